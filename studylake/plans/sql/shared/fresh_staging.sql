-- uses: csv_files, api_pages
-- A staging table filled from all three kinds of source, which stands in for the stored one.
raw_studies AS (
    SELECT
        row_number() OVER (ORDER BY kind, delivery, place) AS id,
        kind AS run_id,
        kind::VARCHAR AS source,
        NULL AS ingested_at,
        payload
    FROM (
        SELECT 1 AS kind, file_id AS delivery, record_no AS place, payload FROM csv_records
        UNION ALL
        SELECT 2, delivery_id, record_no, payload FROM api_records
        UNION ALL
        SELECT
            3,
            record_id,
            row_number() OVER (ORDER BY overall_status NULLS FIRST, interventions NULLS FIRST),
            to_json(external_trials)
        FROM external_trials
    )
)
