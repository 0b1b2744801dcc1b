-- uses: blanks
SELECT
    raw_name,
    array_to_string(list_transform(
        regexp_extract_all(raw_name, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])
    ), '') AS name,
    count(*) AS mentions
FROM (
    SELECT trim(unnest(string_split(conditions, '|')), (FROM blanks)) AS raw_name
    FROM external_trials
)
WHERE raw_name <> ''
GROUP BY raw_name
