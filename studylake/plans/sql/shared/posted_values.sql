-- uses: api_pages
-- The posted date of each pulled study as raw_values.
raw_values AS (
    SELECT
        delivery_id AS id,
        'study' AS part,
        record_no AS place,
        'posted_date' AS field,
        payload ->> '$.protocolSection.statusModule.lastUpdatePostDateStruct.date' AS raw
    FROM api_records
)
