-- uses: issues
SELECT 'records' AS section, 'valid' AS label, count(*) AS n FROM accepted
UNION ALL
SELECT 'records', 'rejected', count(*) FROM records WHERE rejected
UNION ALL
SELECT 'issues', field_name || ': ' || issue_type, count(*) FROM issues GROUP BY ALL
