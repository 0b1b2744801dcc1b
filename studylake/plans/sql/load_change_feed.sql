-- uses: records
SELECT nct_id, pair[1] AS field_name, pair[2] AS old_value, pair[3] AS new_value, id
FROM (
    SELECT nct_id, id, unnest([
        ['brief_title', s.brief_title, w.brief_title],
        ['study_type', s.study_type, w.study_type],
        ['overall_status', s.overall_status, w.overall_status],
        ['phase', s.phase, w.phase],
        ['enrollment', s.enrollment::VARCHAR, w.enrollment::VARCHAR],
        ['start_date', s.start_date::VARCHAR, w.start_date::VARCHAR],
        ['completion_date', s.completion_date::VARCHAR, w.completion_date::VARCHAR],
        ['why_stopped', s.why_stopped, w.why_stopped],
        ['has_results', s.has_results::VARCHAR, w.has_results::VARCHAR]
    ]) AS pair
    FROM studies AS s JOIN winners AS w USING (nct_id)
)
WHERE old_value IS DISTINCT FROM new_value
