WITH observed AS (
    SELECT phase, overall_status = 'COMPLETED' AS is_event, if(
        is_event, completion_date, least(completion_date, timezone('UTC', last_updated_at)::DATE)
    ) - start_date AS days
    FROM studies
    WHERE days >= 0
),
event_times AS (
    SELECT phase, days::INT AS duration_days, (
        SELECT count(*) FROM observed AS peer
        WHERE peer.phase IS NOT DISTINCT FROM observed.phase AND peer.days >= observed.days
    ) AS at_risk, count(*) AS completed
    FROM observed
    WHERE is_event
    GROUP BY phase, days
)
SELECT
    *,
    product(1 - completed / at_risk) OVER (PARTITION BY phase ORDER BY duration_days) AS still_open
FROM event_times
