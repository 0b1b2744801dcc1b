WITH links AS (
    SELECT nct_id, name, count(*) OVER (PARTITION BY name) AS uses
    FROM (SELECT DISTINCT * FROM study_conditions) JOIN conditions USING (condition_id)
)
SELECT
    a.name AS condition_a,
    b.name AS condition_b,
    count(*) AS studies,
    count(*) * (SELECT count(DISTINCT nct_id) FROM links) / (a.uses * b.uses) AS lift
FROM links AS a JOIN links AS b ON a.nct_id = b.nct_id AND a.name < b.name
GROUP BY a.name, b.name, a.uses, b.uses
HAVING count(*) >= 2
