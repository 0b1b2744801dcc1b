-- uses: csv_files, api_pages
-- Run ids and the wording of errors are the job's own choice, and are left out.
SELECT
    first_file_id,
    source_name,
    source_type,
    if(is_sound, 'success', 'failed') AS status,
    n::INT AS records_extracted,
    n::INT AS records_loaded,
    0 AS records_rejected
FROM (
    SELECT
        file_id AS first_file_id,
        'csv:' || file_path AS source_name,
        'csv' AS source_type,
        file_id IN (SELECT file_id FROM sound_csv_files) AS is_sound,
        (SELECT count(*) FROM csv_records WHERE csv_records.file_id = csv_texts.file_id) AS n
    FROM csv_texts
    UNION ALL
    SELECT
        min(file_id),
        'api:registry.example',
        'json_api',
        bool_and(is_sound),
        if(bool_and(is_sound), sum(len(listed)), 0)
    FROM api_pages
    GROUP BY delivery_id
)
