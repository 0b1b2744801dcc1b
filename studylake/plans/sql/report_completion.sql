-- uses: reports
SELECT * FROM completion_report ORDER BY completion_rate_pct DESC, intervention_type
