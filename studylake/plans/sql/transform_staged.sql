-- uses: lists, issues
SELECT
    id,
    if(is_nested, 'api', 'csv') AS layout,
    rejected,
    nct_id,
    (SELECT count(*) FROM staged_conditions AS c WHERE c.id = records.id)::INT AS n_conditions,
    (SELECT count(*) FROM staged_sponsors AS s WHERE s.id = records.id)::INT AS n_sponsors,
    (SELECT count(*) FROM staged_interventions AS i WHERE i.id = records.id)::INT
        AS n_interventions,
    (SELECT count(*) FROM staged_locations AS l WHERE l.id = records.id)::INT AS n_locations,
    (SELECT count(*) FROM staged_outcomes AS o WHERE o.id = records.id)::INT AS n_outcomes,
    id IN (SELECT id FROM staged_eligibility) AS has_eligibility,
    (SELECT count(*) FROM issues WHERE issues.id = records.id)::INT AS n_issues
FROM records
