-- uses: staged_fields
WITH objects AS (
    SELECT source, ingested_at, '' AS prefix, doc AS members FROM documents
    UNION ALL
    SELECT source, ingested_at, 'protocolSection.', doc -> 'protocolSection' FROM documents
)
SELECT
    source,
    prefix || member.key AS key_path,
    count(*) AS records,
    count(*) FILTER (json_type(member.value) <> 'NULL') AS filled,
    min(ingested_at) AS first_seen,
    max(ingested_at) AS last_seen
FROM (
    SELECT * EXCLUDE (members), unnest(map_entries(members::MAP(VARCHAR, JSON))) AS member
    FROM objects
    WHERE json_type(members) = 'OBJECT'
)
GROUP BY ALL
