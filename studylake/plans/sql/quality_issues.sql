-- uses: issues
SELECT * FROM issues
