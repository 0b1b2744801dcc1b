-- uses: one_load, reloaded, issues
WITH counted(item) AS (
    SELECT if(rejected, 'rejected', 'loaded') FROM records
    UNION ALL SELECT 'issues' FROM issues
    UNION ALL SELECT child_table FROM child_rows
    UNION ALL SELECT 'studies' FROM (SELECT nct_id FROM studies UNION SELECT nct_id FROM winners)
    UNION ALL SELECT 'conditions'
        FROM (SELECT name FROM conditions UNION SELECT name FROM staged_conditions)
    UNION ALL SELECT 'sponsors'
        FROM (SELECT name FROM sponsors UNION SELECT name FROM staged_sponsors)
    UNION ALL SELECT 'countries' FROM (
        SELECT name FROM countries UNION SELECT country FROM staged_locations WHERE country <> ''
    )
)
SELECT items.item, count(counted.item) AS n
FROM unnest([
    'loaded', 'rejected', 'issues', 'studies', 'conditions', 'sponsors', 'countries',
    'study_conditions', 'study_sponsors', 'study_locations', 'interventions', 'outcomes',
    'eligibility'
]) AS items(item) LEFT JOIN counted ON counted.item = items.item
GROUP BY ALL
