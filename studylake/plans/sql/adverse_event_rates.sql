-- uses: events, lists
WITH counted AS (
    SELECT * FROM adverse_events WHERE subjects_affected IS NOT NULL AND subjects_at_risk > 0
),
given AS (
    SELECT DISTINCT winners.nct_id, name FROM staged_interventions JOIN winners USING (id)
),
own AS (
    SELECT
        name AS intervention,
        event_term,
        is_serious,
        count(*) AS studies,
        sum(subjects_affected)::BIGINT AS affected,
        sum(subjects_at_risk)::BIGINT AS at_risk,
        list(nct_id) AS own_studies
    FROM counted JOIN given USING (nct_id)
    GROUP BY ALL
),
rates AS (
    SELECT * EXCLUDE (own_studies), affected / at_risk AS rate, (
        SELECT sum(subjects_affected) / sum(subjects_at_risk)
        FROM counted
        WHERE counted.event_term = own.event_term AND counted.is_serious = own.is_serious
            AND NOT list_contains(own_studies, nct_id)
    ) AS other_rate
    FROM own
)
SELECT *, rate / nullif(other_rate, 0) AS rate_ratio FROM rates
