-- uses: records
-- The adverse events that the winners report.
event_lists(nct_id, is_serious, listed) AS (
    SELECT nct_id, true, doc -> '$.resultsSection.adverseEventsModule.seriousEvents[*]'
    FROM winners WHERE is_nested
    UNION ALL
    SELECT nct_id, false, doc -> '$.resultsSection.adverseEventsModule.otherEvents[*]'
    FROM winners WHERE is_nested
),
reported AS (
    SELECT
        nct_id,
        is_serious,
        place,
        trim(entry ->> 'term', (FROM blanks)) AS event_term,
        trim(entry ->> 'organSystem', (FROM blanks)) AS organ,
        [
            n::BIGINT FOR n IN json_extract(entry, '$.stats[*].numAffected')
            IF regexp_full_match(n::VARCHAR, '\d+')
        ] AS affected,
        [
            n::BIGINT FOR n IN json_extract(entry, '$.stats[*].numAtRisk')
            IF regexp_full_match(n::VARCHAR, '\d+')
        ] AS at_risk
    FROM event_lists, unnest(listed) WITH ORDINALITY AS entries(entry, place)
),
adverse_events AS (
    SELECT
        nct_id,
        event_term,
        is_serious,
        arg_min(organ, place) FILTER (organ <> '') AS organ_system,
        sum(list_sum(affected))::BIGINT AS subjects_affected,
        sum(list_sum(at_risk))::BIGINT AS subjects_at_risk
    FROM reported
    WHERE event_term <> ''
    GROUP BY ALL
)
