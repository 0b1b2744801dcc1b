-- uses: fresh_staging, lists
SELECT
    coalesce(used_type, 'UNKNOWN') AS intervention_type,
    count(*) AS studies,
    count(*) FILTER (overall_status = 'COMPLETED') AS completed,
    count(*) FILTER (overall_status IN ('TERMINATED', 'WITHDRAWN', 'SUSPENDED')) AS stopped_early,
    (2000 * completed + count(*)) // (2 * count(*)) / 10 AS completion_rate_pct
FROM winners
    JOIN (SELECT DISTINCT id, intervention_type AS used_type FROM staged_interventions) USING (id)
GROUP BY used_type
HAVING count(*) >= 5
