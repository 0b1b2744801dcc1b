-- uses: blanks
SELECT nct_id, 'completed_without_date' AS rule_name FROM studies
    WHERE overall_status = 'COMPLETED' AND completion_date IS NULL
UNION ALL SELECT nct_id, 'terminated_without_reason' FROM studies
    WHERE overall_status = 'TERMINATED' AND trim(coalesce(why_stopped, ''), (FROM blanks)) = ''
UNION ALL SELECT nct_id, 'primary_after_completion' FROM studies
    WHERE primary_completion_date > completion_date
UNION ALL SELECT nct_id, 'min_age_above_max' FROM studies
    WHERE eligibility.min_age_years > eligibility.max_age_years
