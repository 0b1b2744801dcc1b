-- uses: reports
SELECT * FROM geography_report ORDER BY studies DESC, country LIMIT 10
