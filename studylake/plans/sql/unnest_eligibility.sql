-- uses: lists
SELECT * FROM staged_eligibility
