-- uses: reports
WITH counts(report_no, n) AS (
    SELECT 1, trials FROM type_phase_report
    UNION ALL (SELECT 2, studies FROM conditions_report ORDER BY studies DESC LIMIT 5)
    UNION ALL SELECT 3, studies FROM completion_report
    UNION ALL (SELECT 4, studies FROM geography_report ORDER BY studies DESC LIMIT 5)
    UNION ALL SELECT 5, trials FROM timeline_report
    UNION ALL SELECT 6, trials FROM enrollment_report
)
SELECT
    report,
    report_no::INT AS report_no,
    count(n) AS n_rows,
    sum(n)::BIGINT AS total,
    max(n) AS largest
FROM unnest(['type_phase', 'conditions', 'completion', 'geography', 'timeline', 'enrollment'])
    WITH ORDINALITY AS names(report, report_no) LEFT JOIN counts USING (report_no)
GROUP BY ALL
