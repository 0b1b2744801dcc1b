-- uses: trials
SELECT
    record_id,
    f['start_date'].day AS start_date,
    f['start_date'].day_issue AS start_issue,
    f['primary_completion_date'].day AS primary_completion_date,
    f['primary_completion_date'].day_issue AS primary_issue,
    f['completion_date'].day AS completion_date,
    f['completion_date'].day_issue AS completion_issue
FROM trials
