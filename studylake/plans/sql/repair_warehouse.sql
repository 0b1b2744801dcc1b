WITH bad_studies AS (
    SELECT nct_id FROM studies
    WHERE NOT regexp_full_match(nct_id, 'NCT\d{8}') OR enrollment < 0
        OR enrollment_type NOT IN ('ACTUAL', 'ESTIMATED') OR completion_date < start_date
        OR brief_title IS NULL OR first_loaded_at IS NULL OR last_updated_at IS NULL
),
children(table_name, nct_id, is_bad, lacks_name) AS (
    SELECT 'study_conditions', nct_id, false,
        condition_id NOT IN (SELECT condition_id FROM conditions) FROM study_conditions
    UNION ALL SELECT 'study_sponsors', nct_id, role NOT IN ('LEAD', 'COLLABORATOR'),
        sponsor_id NOT IN (SELECT sponsor_id FROM sponsors) FROM study_sponsors
    UNION ALL SELECT 'study_locations', nct_id, false,
        country_id IS NOT NULL AND country_id NOT IN (SELECT country_id FROM countries)
        FROM study_locations
    UNION ALL SELECT 'interventions', nct_id, false, false FROM interventions
    UNION ALL SELECT 'eligibility', nct_id, eligibility.sex NOT IN ('ALL', 'MALE', 'FEMALE')
        OR eligibility.min_age_years < 0 OR eligibility.max_age_years < 0, false
        FROM studies WHERE eligibility IS NOT NULL
    UNION ALL SELECT 'outcomes', nct_id, outcome.measure IS NULL
        OR coalesce(outcome.outcome_type, '') NOT IN ('PRIMARY', 'SECONDARY', 'OTHER'), false
        FROM studies, unnest(outcomes) AS listed(outcome) WHERE outcome IS NOT NULL
),
judged AS (
    SELECT table_name, nct_id, CASE
        WHEN is_bad THEN 'bad_value'
        WHEN nct_id NOT IN (SELECT nct_id FROM studies) THEN 'missing_study'
        WHEN nct_id IN (FROM bad_studies) THEN 'study_removed'
        WHEN lacks_name THEN 'missing_name'
    END AS reason
    FROM children
    UNION ALL SELECT 'studies', nct_id, 'bad_value' FROM bad_studies
)
SELECT *, count(*) AS removed FROM judged WHERE reason IS NOT NULL GROUP BY ALL
