-- uses: lists
SELECT * FROM staged_sponsors
