-- uses: api_pages
SELECT * REPLACE (payload::VARCHAR AS payload) FROM api_records
