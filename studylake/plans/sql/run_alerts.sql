WITH usual AS (
    SELECT *, (
        SELECT avg(records_loaded) FROM (
            SELECT records_loaded
            FROM ingestion_runs AS earlier
            WHERE earlier.source_name = run.source_name
                AND earlier.status = 'success'
                AND earlier.records_loaded IS NOT NULL
                AND (earlier.started_at, earlier.run_id) < (run.started_at, run.run_id)
            ORDER BY earlier.started_at DESC, earlier.run_id DESC
            LIMIT 10
        )
    ) AS usual_volume, max(started_at) OVER () AS latest_start
    FROM ingestion_runs AS run
)
SELECT run_id, source_name, CASE
    WHEN status = 'failed' THEN 'failed'
    WHEN status = 'running' AND started_at + INTERVAL 24 HOURS < latest_start THEN 'stuck'
    WHEN status = 'success' AND records_loaded = 0 THEN 'empty'
    WHEN status = 'success' AND records_loaded < usual_volume / 2 THEN 'low_volume'
END AS alert, usual_volume
FROM usual
WHERE alert IS NOT NULL
