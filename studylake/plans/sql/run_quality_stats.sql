-- uses: issues
SELECT
    run_id,
    status,
    counts.* EXCLUDE (run_id),
    (SELECT count(*) FROM issues WHERE issues.run_id = counts.run_id) AS issues,
    (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
    if(duration_seconds > 0, (loaded + rejected) / duration_seconds, NULL) AS records_per_second
FROM (
    SELECT
        run_id,
        count(*) FILTER (NOT records.rejected) AS loaded,
        count(DISTINCT nct_id) FILTER (NOT records.rejected) AS studies,
        count(*) FILTER (records.rejected) AS rejected
    FROM records
    GROUP BY run_id
) AS counts LEFT JOIN ingestion_runs USING (run_id)
