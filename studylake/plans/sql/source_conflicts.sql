-- uses: records
WITH latest AS (
    SELECT * FROM accepted QUALIFY id = max(id) OVER (PARTITION BY nct_id, is_nested)
)
SELECT
    nct_id, pair[1] AS field_name, pair[2] AS nested_value, pair[3] AS flat_value,
    nested_id, flat_id
FROM (
    SELECT nct_id, n.id AS nested_id, c.id AS flat_id, unnest([
        ['study_type', n.study_type, c.study_type],
        ['overall_status', n.overall_status, c.overall_status],
        ['phase', n.phase, c.phase],
        ['enrollment', n.enrollment::VARCHAR, c.enrollment::VARCHAR],
        ['start_date', n.start_date::VARCHAR, c.start_date::VARCHAR],
        ['completion_date', n.completion_date::VARCHAR, c.completion_date::VARCHAR]
    ]) AS pair
    FROM latest AS n JOIN latest AS c USING (nct_id)
    WHERE n.is_nested AND NOT c.is_nested
)
WHERE nested_value <> flat_value
