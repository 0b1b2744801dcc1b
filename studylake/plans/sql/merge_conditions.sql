-- uses: lists
-- The ids of new names are the job's own choice, and are left out.
SELECT name, condition_id AS kept_id, condition_id IS NULL AS is_new
FROM conditions FULL JOIN (SELECT DISTINCT name FROM staged_conditions) USING (name)
