-- uses: posted_values, cleaned
SELECT * FROM (
    SELECT delivery_id, record_no, nct_id, f['posted_date'].day AS posted_date, (
        SELECT timezone('UTC', max(started_at))::DATE
        FROM ingestion_runs
        WHERE source_type = 'json_api' AND status = 'success'
    ) AS since_date
    FROM api_records JOIN cleaned ON delivery_id = id AND record_no = place
)
WHERE (posted_date < since_date) IS NOT true
