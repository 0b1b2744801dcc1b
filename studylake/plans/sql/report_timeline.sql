-- uses: reports
SELECT * FROM timeline_report ORDER BY trials DESC, phase
