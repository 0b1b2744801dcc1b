-- uses: lists
SELECT nct_id, name, role
FROM study_sponsors JOIN sponsors USING (sponsor_id) ANTI JOIN winners USING (nct_id)
UNION
SELECT nct_id, name, role FROM staged_sponsors SEMI JOIN winners USING (id)
