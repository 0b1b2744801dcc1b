-- uses: lists
SELECT nct_id, facility, city, state, name AS country, location_id AS kept_id
FROM study_locations LEFT JOIN countries USING (country_id) ANTI JOIN winners USING (nct_id)
UNION ALL
SELECT nct_id, facility, city, state, nullif(country, ''), NULL
FROM staged_locations SEMI JOIN winners USING (id)
