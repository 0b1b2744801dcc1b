-- uses: title_pairs
WITH RECURSIVE neighbours(one, other) AS (
    SELECT unnest([nct_id_a, nct_id_b]), unnest([nct_id_b, nct_id_a]) FROM title_pairs
),
reached(nct_id, member) AS (
    SELECT one, one FROM neighbours
    UNION
    SELECT nct_id, other FROM reached JOIN neighbours ON member = one
)
SELECT nct_id, min(member) AS master_id, count(*) AS group_size FROM reached GROUP BY nct_id
