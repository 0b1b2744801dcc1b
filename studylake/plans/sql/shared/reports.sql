-- The six standard reports, without a limit. Ratios are rounded in integer arithmetic.
type_phase_report AS (
    SELECT
        coalesce(s.study_type, 'UNKNOWN') AS study_type,
        coalesce(s.phase, 'UNKNOWN') AS phase,
        count(*) AS trials,
        (2000 * trials + total) // (2 * total) / 10 AS pct
    FROM (SELECT *, count(*) OVER () AS total FROM studies) AS s
    GROUP BY s.study_type, s.phase, total
),
conditions_report AS (
    SELECT name AS condition, n AS studies, (2000 * n + total) // (2 * total) / 10 AS pct_of_studies
    FROM (
        SELECT name, count(*) AS n, (SELECT nullif(count(*), 0) FROM studies) AS total
        FROM study_conditions JOIN conditions USING (condition_id)
        GROUP BY name
    )
),
completion_report AS (
    SELECT
        coalesce(used_type, 'UNKNOWN') AS intervention_type,
        count(*) AS studies,
        count(*) FILTER (overall_status = 'COMPLETED') AS completed,
        count(*) FILTER (overall_status IN ('TERMINATED', 'WITHDRAWN', 'SUSPENDED'))
            AS stopped_early,
        (2000 * completed + count(*)) // (2 * count(*)) / 10 AS completion_rate_pct
    FROM (SELECT DISTINCT nct_id, intervention_type AS used_type FROM interventions)
        JOIN studies USING (nct_id)
    GROUP BY used_type
    HAVING count(*) >= 5
),
geography_report AS (
    SELECT
        name AS country,
        count(*) AS studies,
        sum(n)::BIGINT AS sites,
        (20 * sites + studies) // (2 * studies) / 10 AS sites_per_study
    FROM (
        SELECT name, nct_id, count(*) AS n
        FROM study_locations JOIN countries USING (country_id)
        GROUP BY ALL
    )
    GROUP BY name
),
timeline_report AS (
    SELECT
        coalesce(s.phase, 'UNKNOWN') AS phase,
        count(*) AS trials,
        count(days) AS with_known_duration,
        ((2 * sum(days) + sign(sum(days)) * count(days)) // (2 * count(days)))::BIGINT AS avg_days,
        round_even(median(days), 0)::BIGINT AS median_days,
        min(start_date) AS earliest_start,
        max(start_date) AS latest_start
    FROM (SELECT *, completion_date - start_date AS days FROM studies) AS s
    GROUP BY s.phase
),
enrollment_report AS (
    SELECT
        coalesce(overall_status, 'UNKNOWN') AS status,
        len(counts) AS trials,
        list_sum(counts)::BIGINT AS total_participants,
        (2 * total_participants + sign(total_participants) * list_count(counts))
            // (2 * list_count(counts)) AS avg_per_trial,
        list_max(counts) AS largest_trial
    FROM (SELECT overall_status, list(enrollment) AS counts FROM studies GROUP BY ALL)
)
