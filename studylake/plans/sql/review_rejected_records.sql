-- uses: records
WITH titled AS (
    SELECT
        *,
        trim(regexp_replace(lower(brief_title), '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g')) AS title
    FROM (
        SELECT id, run_id, rejected, nct_id, brief_title FROM records
        UNION ALL
        SELECT NULL, NULL, false, nct_id, brief_title FROM studies
    )
),
reviewed AS (
    SELECT *, ARRAY(
        SELECT DISTINCT nct_id FROM titled AS known
        WHERE NOT known.rejected AND (known.nct_id = titled.nct_id OR known.title = titled.title)
    ) AS matches
    FROM titled
    WHERE rejected
)
SELECT id, run_id, if(len(matches) = 1, matches[1], reviewed.nct_id) AS nct_id, if(
    reviewed.nct_id IS NULL,
    if(len(matches) = 1, 'identified_by_title', 'unidentified'),
    if(len(matches) = 1, 'known_study', 'missing_study')
) AS finding
FROM reviewed
