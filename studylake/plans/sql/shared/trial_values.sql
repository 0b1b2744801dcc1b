-- uses: blanks
-- The text columns of external_trials as raw_values, with a number for each row.
numbered_trials AS MATERIALIZED (
    SELECT
        row_number() OVER () AS id,
        *,
        regexp_extract_all(age, '(?i)\d+[\pZ\t-\r\x1c-\x1f\x85]*(year|month|week|day)') AS ages,
        ages[1] AS first_age,
        ages[2] AS second_age
    FROM external_trials
),
raw_values AS (
    SELECT id, 'study' AS part, 0 AS place, field, raw
    FROM numbered_trials UNPIVOT INCLUDE NULLS (raw FOR field IN (
        nct_id, brief_title, official_title, study_type, overall_status, enrollment, start_date,
        primary_completion_date, completion_date, sex, minimum_age, healthy_volunteers,
        first_age, second_age
    ))
    UNION ALL
    SELECT id, 'phase', place, 'token', token
    FROM numbered_trials, unnest(string_split(phase, '|')) WITH ORDINALITY AS tokens(token, place)
    WHERE trim(phase, (FROM blanks)) <> ''
)
