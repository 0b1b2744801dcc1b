-- uses: trials
SELECT record_id, f['study_type'].code AS study_type, f['overall_status'].code AS overall_status
FROM trials
