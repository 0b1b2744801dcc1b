-- uses: lists
SELECT nct_id, name
FROM study_conditions JOIN conditions USING (condition_id) ANTI JOIN winners USING (nct_id)
UNION
SELECT nct_id, name FROM staged_conditions SEMI JOIN winners USING (id)
