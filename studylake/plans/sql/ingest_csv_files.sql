-- uses: csv_files
SELECT
    file_id,
    record_no,
    source,
    trim(
        coalesce(payload ->> 'nct_id', payload ->> 'nct_number', payload ->> 'nctid'),
        (FROM blanks)
    ) AS nct_id,
    n_keys,
    n_filled,
    payload::VARCHAR AS payload
FROM csv_records
