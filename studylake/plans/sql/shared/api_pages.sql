-- uses: blanks
-- The API pages, and the studies of those pulls whose pages are all sound.
api_pages AS (
    SELECT
        file_id,
        delivery_id,
        coalesce(json_type(try_cast(body AS JSON)) = 'OBJECT', false) AS is_sound,
        try_cast(body AS JSON) -> '$.studies[*]' AS listed
    FROM landing_files
    WHERE source_type = 'json_api'
),
api_records AS (
    SELECT
        delivery_id,
        row_number() OVER (PARTITION BY delivery_id ORDER BY file_id, place)::INT AS record_no,
        file_id,
        'api:registry.example' AS source,
        trim(coalesce(
            nullif(payload ->> 'nct_id', ''),
            nullif(payload ->> 'nct_number', ''),
            nullif(payload ->> 'nctid', ''),
            nullif(payload ->> '$.protocolSection.identificationModule.nctId', '')
        ), (FROM blanks)) AS nct_id,
        payload
    FROM (
        SELECT
            file_id, delivery_id, generate_subscripts(listed, 1) AS place, unnest(listed) AS payload
        FROM api_pages
    )
    WHERE delivery_id NOT IN (SELECT delivery_id FROM api_pages WHERE NOT is_sound)
)
