-- uses: reports
SELECT * FROM conditions_report ORDER BY studies DESC, condition LIMIT 10
