-- uses: records
SELECT
    id, nct_id, brief_title, official_title, study_type, overall_status, phase, enrollment,
    enrollment_type, start_date, primary_completion_date, completion_date, why_stopped, has_results
FROM accepted
WHERE NOT is_nested
