-- uses: lists, issues
SELECT
    nct_id,
    brief_title,
    (SELECT count(*) FROM staged_conditions AS c WHERE c.id = winners.id) AS n_conditions,
    (SELECT count(DISTINCT (name, role)) FROM staged_sponsors AS s WHERE s.id = winners.id)
        AS n_sponsors,
    (SELECT count(*) FROM staged_locations AS l WHERE l.id = winners.id) AS n_sites,
    (SELECT count(*) FROM staged_interventions AS i WHERE i.id = winners.id) AS n_interventions,
    (SELECT count(*) FROM staged_outcomes AS o WHERE o.id = winners.id) AS n_outcomes,
    id IN (SELECT id FROM staged_eligibility) AS has_eligibility,
    (SELECT 2 * count(*) FROM issues WHERE issues.nct_id = winners.nct_id) AS n_logged_issues
FROM winners
