-- uses: issues
SELECT
    run_id,
    count(*) FILTER (NOT records.rejected) AS loaded,
    count(*) FILTER (records.rejected) AS rejected,
    (SELECT count(*) FROM issues WHERE issues.run_id = records.run_id) AS issues,
    count(DISTINCT nct_id) FILTER (NOT records.rejected AND studies.nct_id IS NULL)
        AS studies_inserted,
    count(DISTINCT studies.nct_id) FILTER (NOT records.rejected) AS studies_updated,
    if(run_id IN (SELECT run_id FROM ingestion_runs), count(*) FILTER (records.rejected), NULL)
        AS ledger_rejected
FROM records LEFT JOIN studies USING (nct_id)
GROUP BY run_id
ORDER BY count(*) DESC, run_id DESC
LIMIT 1
