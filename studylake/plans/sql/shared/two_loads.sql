-- uses: records
-- The records that stand after loading those ingested before 2025, and then the others.
loaded AS (
    SELECT *, if(ingested_at < TIMESTAMPTZ '2025-01-01 00:00:00+00', 1, 2) AS call_no
    FROM accepted
    QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY call_no DESC, id DESC) = 1
)
