WITH listed AS (
    SELECT outcome FROM studies, unnest(outcomes) AS entries(outcome) WHERE outcome IS NOT NULL
)
SELECT 'required' AS rule_name, count(*) AS violations FROM studies
    WHERE nct_id IS NULL OR brief_title IS NULL
        OR first_loaded_at IS NULL OR last_updated_at IS NULL
UNION ALL SELECT 'id_pattern', count(*) FROM studies WHERE NOT regexp_full_match(nct_id, 'NCT\d{8}')
UNION ALL SELECT 'enrollment', count(*) FROM studies WHERE enrollment < 0
UNION ALL SELECT 'enrollment_type', count(*) FROM studies
    WHERE enrollment_type NOT IN ('ACTUAL', 'ESTIMATED')
UNION ALL SELECT 'date_order', count(*) FROM studies WHERE completion_date < start_date
UNION ALL SELECT 'sex', count(*) FROM studies WHERE eligibility.sex NOT IN ('ALL', 'MALE', 'FEMALE')
UNION ALL SELECT 'min_age', count(*) FROM studies WHERE eligibility.min_age_years < 0
UNION ALL SELECT 'max_age', count(*) FROM studies WHERE eligibility.max_age_years < 0
UNION ALL SELECT 'outcome_type', count(*) FROM listed
    WHERE outcome.outcome_type NOT IN ('PRIMARY', 'SECONDARY', 'OTHER')
UNION ALL SELECT 'outcome_required', count(*) FROM listed
    WHERE outcome.outcome_type IS NULL OR outcome.measure IS NULL
UNION ALL SELECT 'role', count(*) FROM study_sponsors WHERE role NOT IN ('LEAD', 'COLLABORATOR')
