-- uses: lists
-- The ids of new names are the job's own choice, and are left out.
SELECT name, country_id AS kept_id, country_id IS NULL AS is_new
FROM countries
    FULL JOIN (SELECT DISTINCT country AS name FROM staged_locations WHERE country <> '')
    USING (name)
