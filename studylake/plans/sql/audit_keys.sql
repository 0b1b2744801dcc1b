WITH checked(table_name, check_name, verdicts) AS (
    SELECT 'studies', 'primary_key', ARRAY(SELECT count(*) > 1 FROM studies GROUP BY nct_id)
    UNION ALL SELECT 'conditions', 'primary_key',
        ARRAY(SELECT count(*) > 1 FROM conditions GROUP BY condition_id)
    UNION ALL SELECT 'sponsors', 'primary_key',
        ARRAY(SELECT count(*) > 1 FROM sponsors GROUP BY sponsor_id)
    UNION ALL SELECT 'countries', 'primary_key',
        ARRAY(SELECT count(*) > 1 FROM countries GROUP BY country_id)
    UNION ALL SELECT 'study_conditions', 'primary_key',
        ARRAY(SELECT count(*) > 1 FROM study_conditions GROUP BY nct_id, condition_id)
    UNION ALL SELECT 'study_sponsors', 'primary_key',
        ARRAY(SELECT count(*) > 1 FROM study_sponsors GROUP BY nct_id, sponsor_id, role)
    UNION ALL SELECT 'study_locations', 'primary_key',
        ARRAY(SELECT count(*) > 1 FROM study_locations GROUP BY location_id)
    UNION ALL SELECT 'interventions', 'primary_key',
        ARRAY(SELECT count(*) > 1 FROM interventions GROUP BY intervention_id)
    UNION ALL SELECT 'conditions', 'unique_name',
        ARRAY(SELECT count(*) > 1 FROM conditions GROUP BY name)
    UNION ALL SELECT 'sponsors', 'unique_name',
        ARRAY(SELECT count(*) > 1 FROM sponsors GROUP BY name)
    UNION ALL SELECT 'countries', 'unique_name',
        ARRAY(SELECT count(*) > 1 FROM countries GROUP BY name)
    UNION ALL SELECT 'study_conditions', 'missing_study',
        ARRAY(SELECT nct_id NOT IN (SELECT nct_id FROM studies) FROM study_conditions)
    UNION ALL SELECT 'study_sponsors', 'missing_study',
        ARRAY(SELECT nct_id NOT IN (SELECT nct_id FROM studies) FROM study_sponsors)
    UNION ALL SELECT 'study_locations', 'missing_study',
        ARRAY(SELECT nct_id NOT IN (SELECT nct_id FROM studies) FROM study_locations)
    UNION ALL SELECT 'interventions', 'missing_study',
        ARRAY(SELECT nct_id NOT IN (SELECT nct_id FROM studies) FROM interventions)
    UNION ALL SELECT 'study_conditions', 'missing_name', ARRAY(
        SELECT condition_id NOT IN (SELECT condition_id FROM conditions) FROM study_conditions
    )
    UNION ALL SELECT 'study_sponsors', 'missing_name',
        ARRAY(SELECT sponsor_id NOT IN (SELECT sponsor_id FROM sponsors) FROM study_sponsors)
    UNION ALL SELECT 'study_locations', 'missing_name', ARRAY(
        SELECT country_id NOT IN (SELECT country_id FROM countries)
        FROM study_locations
        WHERE country_id IS NOT NULL
    )
)
SELECT table_name, check_name, len(list_filter(verdicts, lambda failed: failed)) AS violations
FROM checked
