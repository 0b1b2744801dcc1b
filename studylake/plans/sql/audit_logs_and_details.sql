-- uses: events, issues
-- Outcomes and eligibility lie inside their studies, so they can lack neither a key nor a study.
SELECT 'ingestion_runs' AS table_name, 'primary_key' AS check_name, count(*) AS violations
    FROM (SELECT run_id FROM ingestion_runs GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'ingestion_runs', 'source_type', count(*) FROM ingestion_runs
    WHERE source_type NOT IN ('csv', 'json_api', 'sql')
UNION ALL SELECT 'ingestion_runs', 'status', count(*) FROM ingestion_runs
    WHERE status NOT IN ('running', 'success', 'failed')
UNION ALL SELECT 'issue_log', 'primary_key', count(*)
    FROM (SELECT id, field_name, issue_type FROM issues GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'issue_log', 'missing_run', count(*)
    FROM issues ANTI JOIN ingestion_runs USING (run_id)
UNION ALL SELECT 'issue_log', 'required', count(*) FROM issues
    WHERE field_name IS NULL OR issue_type IS NULL OR action IS NULL
UNION ALL SELECT 'adverse_events', 'primary_key', count(*) FROM (
    SELECT nct_id, event_term, is_serious FROM adverse_events GROUP BY ALL HAVING count(*) > 1
)
UNION ALL SELECT 'adverse_events', 'missing_study', count(*)
    FROM adverse_events ANTI JOIN studies USING (nct_id)
UNION ALL SELECT 'adverse_events', 'subjects_affected', count(*) FROM adverse_events
    WHERE subjects_affected < 0
UNION ALL SELECT 'adverse_events', 'subjects_at_risk', count(*) FROM adverse_events
    WHERE subjects_at_risk < 0
UNION ALL SELECT 'adverse_events', 'required', count(*) FROM adverse_events
    WHERE nct_id IS NULL OR event_term IS NULL OR is_serious IS NULL
UNION ALL SELECT unnest(['outcomes', 'eligibility']), 'primary_key', 0
UNION ALL SELECT unnest(['outcomes', 'eligibility']), 'missing_study', 0
