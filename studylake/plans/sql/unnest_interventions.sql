-- uses: lists
SELECT * FROM staged_interventions
