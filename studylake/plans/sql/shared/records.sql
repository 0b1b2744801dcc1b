-- uses: staged_values, cleaned
-- Staged records with their clean values, the accepted ones among them, and each study's winner.
records AS (
    SELECT
        documents.*,
        f,
        f['nct_id'].study_id AS nct_id,
        f['brief_title'].text AS brief_title,
        f['official_title'].text AS official_title,
        f['study_type'].code AS study_type,
        f['overall_status'].code AS overall_status,
        phase,
        f['enrollment'].people AS enrollment,
        CASE WHEN f['enrollment_type'].code IN ('ACTUAL', 'ESTIMATED')
            THEN f['enrollment_type'].code END AS enrollment_type,
        f['start_date'].day AS start_date,
        f['primary_completion_date'].day AS primary_completion_date,
        if(f['completion_date'].day < start_date, NULL, f['completion_date'].day)
            AS completion_date,
        f['why_stopped'].text AS why_stopped,
        is_nested AND coalesce((doc -> 'hasResults')::VARCHAR = 'true', false) AS has_results,
        nct_id IS NULL OR brief_title IS NULL AS rejected
    FROM documents JOIN cleaned USING (id) LEFT JOIN phases USING (id)
    WHERE part = 'study'
),
accepted AS (
    SELECT * FROM records WHERE NOT rejected
),
winners AS (
    SELECT * FROM accepted WHERE id IN (SELECT max(id) FROM accepted GROUP BY nct_id)
)
