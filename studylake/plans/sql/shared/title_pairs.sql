-- Every pair of studies whose titles share at least 85% of their words.
title_words AS (
    SELECT nct_id, len(words) AS n_words, unnest(words) AS word
    FROM (
        SELECT
            nct_id,
            list_distinct(regexp_extract_all(lower(brief_title), '[\pL\p{Nd}]+')) AS words
        FROM studies
    )
),
title_pairs AS (
    SELECT
        a.nct_id AS nct_id_a,
        b.nct_id AS nct_id_b,
        count(*) / (a.n_words + b.n_words - count(*)) AS similarity
    FROM title_words AS a JOIN title_words AS b ON a.word = b.word AND a.nct_id < b.nct_id
    GROUP BY a.nct_id, b.nct_id, a.n_words, b.n_words
    HAVING similarity >= 0.85
)
