-- uses: lists
-- The ids of new names are the job's own choice, and are left out.
SELECT
    name,
    sponsor_id AS kept_id,
    coalesce(sponsors.agency_class, first_mentions.agency_class) AS agency_class,
    sponsor_id IS NULL AS is_new
FROM sponsors FULL JOIN (
    SELECT * FROM staged_sponsors
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY id, ordinal) = 1
) AS first_mentions USING (name)
