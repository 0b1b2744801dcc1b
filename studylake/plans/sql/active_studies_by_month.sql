WITH periods AS (
    SELECT
        phase,
        enrollment,
        date_trunc('month', start_date) AS first_month,
        date_trunc('month', completion_date) AS last_month
    FROM studies
    WHERE completion_date >= start_date
),
months AS (
    SELECT
        phase,
        unnest(generate_series(min(first_month), max(last_month), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM periods
    GROUP BY phase
)
SELECT
    months.*,
    count(*) FILTER (first_month = month_start) AS started,
    count(*) FILTER (last_month = month_start) AS ended,
    count(first_month) AS active,
    coalesce(sum(enrollment), 0)::BIGINT AS active_participants
FROM months LEFT JOIN periods
    ON months.phase IS NOT DISTINCT FROM periods.phase
    AND month_start BETWEEN first_month AND last_month
GROUP BY ALL
