-- uses: records
SELECT
    nct_id,
    id,
    run_id,
    source,
    versions,
    n_sources,
    f['posted_date'].day AS posted_date,
    newest_posted_date,
    coalesce(posted_date < newest_posted_date, false) AS is_outdated
FROM winners JOIN (
    SELECT
        nct_id,
        count(*) AS versions,
        count(DISTINCT source) AS n_sources,
        max(f['posted_date'].day) AS newest_posted_date
    FROM accepted
    GROUP BY nct_id
) USING (nct_id)
