-- uses: two_loads, reloaded
SELECT
    final.*,
    count(*) FILTER (child_table = 'study_conditions') AS n_conditions,
    count(*) FILTER (child_table = 'study_sponsors') AS n_sponsors,
    count(*) FILTER (child_table = 'study_locations') AS n_sites,
    count(*) FILTER (child_table = 'interventions') AS n_interventions
FROM (
    SELECT nct_id, call_no AS last_call, overall_status, enrollment FROM loaded
    UNION ALL
    SELECT nct_id, 0, overall_status, enrollment FROM studies ANTI JOIN loaded USING (nct_id)
) AS final LEFT JOIN child_rows USING (nct_id)
GROUP BY ALL
