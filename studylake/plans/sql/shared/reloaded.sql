-- uses: lists
-- The study behind each child row after a load. The winners are the rows of loaded(id, nct_id).
child_rows(child_table, nct_id) AS (
    SELECT * FROM (
        SELECT 'study_conditions', nct_id FROM study_conditions
        UNION ALL SELECT 'study_sponsors', nct_id FROM study_sponsors
        UNION ALL SELECT 'study_locations', nct_id FROM study_locations
        UNION ALL SELECT 'interventions', nct_id FROM interventions
        UNION ALL SELECT 'eligibility', nct_id FROM studies WHERE eligibility IS NOT NULL
        UNION ALL SELECT 'outcomes', nct_id FROM studies, unnest(outcomes) AS listed(outcome)
            WHERE outcome IS NOT NULL
    ) ANTI JOIN loaded USING (nct_id)
    UNION ALL
    SELECT child_table, nct_id FROM (
        SELECT 'study_conditions' AS child_table, id FROM staged_conditions
        UNION ALL SELECT 'study_sponsors', id FROM staged_sponsors GROUP BY id, name, role
        UNION ALL SELECT 'study_locations', id FROM staged_locations
        UNION ALL SELECT 'interventions', id FROM staged_interventions
        UNION ALL SELECT 'eligibility', id FROM staged_eligibility
        UNION ALL SELECT 'outcomes', id FROM staged_outcomes
    ) JOIN loaded USING (id)
)
