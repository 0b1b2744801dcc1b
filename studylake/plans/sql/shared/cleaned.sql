-- uses: blanks
-- Every reading of every value in raw_values(id, part, place, field, raw). There is one row per
-- id, part and place, whose map f leads from a field to its readings.
trimmed_values AS (
    SELECT
        *,
        nullif(trim(raw, (FROM blanks)), '') AS text
    FROM raw_values
),
spaced_values AS (
    SELECT *, regexp_replace(upper(text), '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g') AS plain
    FROM trimmed_values
),
parsed_values AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(plain, '\d{4}(-\d\d?){0,2}|[A-Z]+ (\d\d?, )?\d{4}')
            AND NOT contains(plain, '0000')
            THEN try_strptime(plain, ['%Y-%m-%d', '%Y-%m', '%Y', '%B %d, %Y', '%B %Y'])::DATE
        END AS day,
        CASE WHEN regexp_full_match(
            regexp_replace(plain, '\d+(_\d+)*', '9', 'g'), '[+-]?(9\.?|9?\.9)(E[+-]?9)?'
        ) THEN trunc(try_cast(replace(plain, '_', '') AS DOUBLE)) END AS number,
        regexp_extract(
            plain, '^(\d+(?:\.\d+)?) ?(YEAR|MONTH|WEEK|DAY|HOUR|MINUTE)', ['amount', 'unit']
        ) AS age,
        try_cast(printf('%.2f', try_cast(age['amount'] AS DOUBLE) / CASE age['unit']
            WHEN 'YEAR' THEN 1 WHEN 'MONTH' THEN 12 WHEN 'WEEK' THEN 52
            WHEN 'DAY' THEN 365 WHEN 'HOUR' THEN 8760 WHEN 'MINUTE' THEN 525600
        END) AS DECIMAL(5, 2)) AS years
    FROM spaced_values
),
cleaned AS (
    SELECT id, part, place, map_from_entries(list((field, {
        raw: raw,
        text: text,
        study_id: CASE WHEN regexp_full_match(plain, 'NCT\d{8}') THEN plain END,
        code: trim(regexp_replace(plain, '[ ,/-]+', '_', 'g'), '_'),
        title: array_to_string(list_transform(
            regexp_extract_all(text, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
            lambda run: upper(run[1]) || lower(run[2:])
        ), ''),
        day: day,
        day_issue: CASE
            WHEN day IS NULL AND text IS NOT NULL THEN 'invalid_date'
            WHEN regexp_full_match(plain, '\d+(-\d+)?|[A-Z]+ \d+') THEN 'partial_date'
        END,
        people: CASE WHEN number BETWEEN 0 AND 2147483647 THEN number::INT END,
        years: years,
        years_issue: CASE
            WHEN years IS NULL AND plain NOT IN ('N/A', 'NA', 'NONE') THEN 'invalid_age'
        END,
        sex: CASE
            WHEN plain IN ('ALL', 'MALE', 'FEMALE') THEN plain
            WHEN plain = 'M' THEN 'MALE'
            WHEN plain = 'F' THEN 'FEMALE'
        END,
        flag: CASE
            WHEN plain IN ('TRUE', 'YES', 'T', 'Y', '1', 'ACCEPTS HEALTHY VOLUNTEERS') THEN true
            WHEN plain IN ('FALSE', 'NO', 'F', 'N', '0') THEN false
        END
    }))) AS f
    FROM parsed_values
    GROUP BY ALL
),
phase_tokens AS (
    SELECT DISTINCT id, regexp_replace(upper(coalesce(text, '')), '[ _]', '', 'g') AS token
    FROM trimmed_values
    WHERE part = 'phase'
),
phases AS (
    SELECT id, coalesce(
        string_agg(label, '/' ORDER BY label)
            FILTER (token NOT IN ('', 'N/A', 'NA', 'NOTAPPLICABLE', 'NONE')),
        'NA'
    ) AS phase
    FROM (SELECT *, if(token = 'EARLYPHASE1', 'EARLY_PHASE1', token) AS label FROM phase_tokens)
    GROUP BY id
)
