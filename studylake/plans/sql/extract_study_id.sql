-- uses: blanks
SELECT id, found AS nct_id, nct_id AS stored_id, found IS DISTINCT FROM stored_id AS differs
FROM (
    SELECT id, nct_id, trim(coalesce(
        nullif(payload ->> 'nct_id', ''),
        nullif(payload ->> 'nct_number', ''),
        nullif(payload ->> 'nctid', ''),
        nullif(payload ->> '$.protocolSection.identificationModule.nctId', '')
    ), (FROM blanks)) AS found
    FROM raw_studies
)
