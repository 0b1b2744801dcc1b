-- uses: api_pages
SELECT delivery_id, record_no, nct_id, list_filter(
    payload ->> '$.protocolSection.conditionsModule.conditions[*]',
    lambda name: name ILIKE '%fever%'
)[1] AS matched_condition
FROM api_records
WHERE matched_condition IS NOT NULL
ORDER BY delivery_id, record_no
LIMIT 500
