-- uses: lists
SELECT nct_id, intervention_type, name, description, intervention_id AS kept_id
FROM interventions ANTI JOIN winners USING (nct_id)
UNION ALL
SELECT nct_id, intervention_type, name, description, NULL
FROM staged_interventions SEMI JOIN winners USING (id)
