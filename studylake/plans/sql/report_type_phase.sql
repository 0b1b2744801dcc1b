-- uses: reports
SELECT * FROM type_phase_report ORDER BY trials DESC, study_type, phase
