WITH entries AS (
    SELECT DISTINCT nct_id, condition_id, country_id, start_date, completion_date
    FROM studies JOIN study_conditions USING (nct_id) JOIN study_locations USING (nct_id)
    WHERE completion_date >= start_date AND country_id IS NOT NULL
)
SELECT a.nct_id, condition_id, country_id, count(*) - 1 AS competitors
FROM entries AS a JOIN entries AS b USING (condition_id, country_id)
WHERE a.start_date <= b.completion_date AND b.start_date <= a.completion_date
GROUP BY ALL
