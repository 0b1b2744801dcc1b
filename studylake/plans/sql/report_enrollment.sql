-- uses: reports
SELECT * FROM enrollment_report ORDER BY trials DESC, status
