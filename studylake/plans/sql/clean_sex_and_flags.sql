-- uses: trials
SELECT
    record_id,
    f['sex'].sex AS sex,
    if(sex IS NULL AND f['sex'].text <> '', 'unknown_value', NULL) AS sex_issue,
    f['healthy_volunteers'].flag AS healthy_volunteers
FROM trials
