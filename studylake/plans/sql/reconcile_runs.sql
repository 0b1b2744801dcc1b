SELECT run_id, status, records_loaded, coalesce(n, 0) AS staged, CASE
    WHEN status IS NULL THEN 'no_ledger_row'
    WHEN status <> 'success' THEN if(staged > 0, 'unfinished_with_rows', 'ok')
    WHEN records_loaded IS NULL THEN 'count_unknown'
    WHEN records_loaded = staged THEN 'ok'
    ELSE if(staged = 0, 'not_in_staging', 'count_differs')
END AS finding
FROM ingestion_runs
    FULL JOIN (SELECT run_id, count(*) AS n FROM raw_studies GROUP BY run_id) USING (run_id)
