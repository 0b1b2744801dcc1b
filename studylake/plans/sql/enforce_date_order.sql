-- uses: trials
SELECT
    record_id,
    start_date,
    if(stated < start_date, NULL, stated) AS completion_date,
    (completion_date - start_date)::INT AS duration_days,
    if(stated < start_date, 'completion_before_start', NULL) AS issue_type,
    if(stated < start_date, stated::VARCHAR, NULL) AS raw_value
FROM (
    SELECT record_id, f['start_date'].day AS start_date, f['completion_date'].day AS stated
    FROM trials
)
