-- uses: records
WITH dated AS (
    SELECT
        id, nct_id, overall_status, rejected, ingested_at,
        date_trunc('month', timezone('UTC', ingested_at)) AS ingest_month
    FROM records
),
months AS (
    SELECT unnest(generate_series(min(ingest_month), max(ingest_month), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM dated
)
SELECT month_start, overall_status, count(*) AS studies
FROM (
    SELECT * FROM months JOIN dated ON ingest_month <= month_start
    WHERE NOT rejected
    QUALIFY row_number() OVER (
        PARTITION BY month_start, nct_id ORDER BY ingested_at DESC, id DESC
    ) = 1
)
GROUP BY ALL
