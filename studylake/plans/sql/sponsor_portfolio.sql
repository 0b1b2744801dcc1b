WITH led AS (
    SELECT DISTINCT * FROM study_sponsors JOIN studies USING (nct_id) WHERE role = 'LEAD'
)
SELECT
    sponsors.*,
    count(*) AS studies,
    count(*) FILTER (overall_status = 'COMPLETED') AS completed,
    count(*) FILTER (overall_status IN ('TERMINATED', 'WITHDRAWN', 'SUSPENDED')) AS stopped_early,
    count(*) FILTER (has_results) AS with_results,
    sum(enrollment)::BIGINT AS total_participants,
    (
        SELECT count(DISTINCT country_id) FROM led JOIN study_locations USING (nct_id)
        WHERE led.sponsor_id = sponsors.sponsor_id
    ) AS n_countries,
    rank() OVER (PARTITION BY agency_class ORDER BY count(*) DESC)::INT AS class_rank
FROM sponsors JOIN led USING (sponsor_id)
GROUP BY sponsors.sponsor_id, name, agency_class
