SELECT max(id) AS id, arg_max(run_id, id) AS run_id, min(id) AS first_id, count(*) AS copies
FROM raw_studies
GROUP BY payload
