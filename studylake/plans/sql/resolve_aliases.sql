-- uses: staged_fields
SELECT * EXCLUDE (posted_date) FROM flat_fields
