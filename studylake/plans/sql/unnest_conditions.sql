-- uses: lists
SELECT * FROM staged_conditions
