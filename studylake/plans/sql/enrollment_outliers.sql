WITH peers AS (
    SELECT study_type, phase, list(enrollment ORDER BY enrollment) AS sorted, count(*) AS n
    FROM studies
    WHERE enrollment > 0
    GROUP BY ALL
)
SELECT
    nct_id, s.study_type, s.phase, enrollment,
    sorted[(n + 3) // 4] AS q1,
    sorted[(3 * n + 3) // 4] AS q3
FROM studies AS s JOIN peers
    ON s.study_type IS NOT DISTINCT FROM peers.study_type
    AND s.phase IS NOT DISTINCT FROM peers.phase
WHERE n >= 5 AND enrollment > q3 + 10::BIGINT * (q3 - q1)
