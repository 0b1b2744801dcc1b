-- uses: records
SELECT
    * EXCLUDE (first_loaded_at, last_updated_at, load_action),
    (completion_date - start_date)::INT AS duration_days,
    coalesce(first_loaded_at, TIMESTAMPTZ '2026-03-01 00:00:00+00') AS first_loaded_at,
    coalesce(last_updated_at, TIMESTAMPTZ '2026-03-01 00:00:00+00') AS last_updated_at,
    load_action
FROM (
    SELECT * EXCLUDE (eligibility, outcomes), 'kept' AS load_action
    FROM studies ANTI JOIN winners USING (nct_id)
    UNION ALL BY NAME
    SELECT
        nct_id, brief_title, official_title, study_type, overall_status, phase, enrollment,
        enrollment_type, start_date, primary_completion_date, completion_date, why_stopped,
        has_results, first_loaded_at,
        if(first_loaded_at IS NULL, 'inserted', 'updated') AS load_action
    FROM winners LEFT JOIN (SELECT nct_id, first_loaded_at FROM studies) USING (nct_id)
)
