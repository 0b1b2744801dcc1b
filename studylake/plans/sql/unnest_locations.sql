-- uses: lists
SELECT * FROM staged_locations
