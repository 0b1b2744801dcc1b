SELECT nct_id, min(nct_id) OVER same AS master_id, count(*) OVER same AS group_size
FROM studies JOIN (
    SELECT nct_id, min(sponsor_id) AS lead_id FROM study_sponsors WHERE role = 'LEAD' GROUP BY ALL
) USING (nct_id)
WINDOW same AS (
    PARTITION BY
        lead_id,
        start_date,
        completion_date,
        trim(regexp_replace(lower(brief_title), '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'))
)
QUALIFY group_size > 1
