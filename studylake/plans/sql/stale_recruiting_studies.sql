SELECT
    nct_id,
    overall_status,
    (today - timezone('UTC', last_updated_at)::DATE)::INT AS days_stale,
    coalesce(completion_date < today, false) AS past_completion
FROM (SELECT *, timezone('UTC', max(last_updated_at) OVER ())::DATE AS today FROM studies)
WHERE overall_status IN ('RECRUITING', 'NOT_YET_RECRUITING') AND days_stale > 730
