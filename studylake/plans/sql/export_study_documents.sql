SELECT
    nct_id,
    brief_title,
    overall_status,
    list_sort(ARRAY(
        SELECT DISTINCT name FROM study_conditions AS link JOIN conditions USING (condition_id)
        WHERE link.nct_id = s.nct_id
    )) AS conditions,
    list_sort(ARRAY(
        SELECT DISTINCT name FROM study_sponsors AS link JOIN sponsors USING (sponsor_id)
        WHERE link.nct_id = s.nct_id AND role = 'LEAD'
    )) AS lead_sponsors,
    list_sort(ARRAY(
        SELECT DISTINCT name FROM study_sponsors AS link JOIN sponsors USING (sponsor_id)
        WHERE link.nct_id = s.nct_id AND role = 'COLLABORATOR'
    )) AS collaborators,
    list_sort(ARRAY(SELECT DISTINCT name FROM interventions AS used WHERE used.nct_id = s.nct_id))
        AS interventions,
    list_sort(ARRAY(
        SELECT DISTINCT name FROM study_locations AS site JOIN countries USING (country_id)
        WHERE site.nct_id = s.nct_id
    )) AS countries,
    (SELECT count(*) FROM study_locations AS site WHERE site.nct_id = s.nct_id) AS n_sites
FROM studies AS s
