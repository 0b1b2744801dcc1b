-- uses: issues
SELECT id, run_id, nct_id, field_name, issue_type, raw_value
FROM issues
WHERE action = 'rejected_record'
