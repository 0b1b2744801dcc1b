-- uses: records
-- The records that stand after one load of all staging.
loaded AS (
    SELECT * FROM winners
)
