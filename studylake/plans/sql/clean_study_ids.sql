-- uses: trials
SELECT
    record_id,
    f['nct_id'].raw AS raw_id,
    f['nct_id'].study_id AS nct_id,
    if(nct_id IS NULL, 'invalid_nct_id', NULL) AS issue_type
FROM trials
