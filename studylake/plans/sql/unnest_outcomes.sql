-- uses: lists
SELECT * FROM staged_outcomes
