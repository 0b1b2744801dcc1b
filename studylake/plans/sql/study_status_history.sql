-- uses: records
WITH numbered AS (
    SELECT
        nct_id,
        overall_status,
        ingested_at,
        row_number() OVER (PARTITION BY nct_id ORDER BY ingested_at, id) AS place,
        row_number() OVER (PARTITION BY nct_id, overall_status ORDER BY ingested_at, id) AS nth
    FROM accepted
)
SELECT
    nct_id,
    row_number() OVER (PARTITION BY nct_id ORDER BY min(place))::INT AS period_no,
    overall_status,
    min(ingested_at) AS valid_from,
    lead(min(ingested_at)) OVER (PARTITION BY nct_id ORDER BY min(place)) AS valid_to,
    count(*) AS records
FROM numbered
GROUP BY nct_id, overall_status, place - nth
