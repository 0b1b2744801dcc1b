-- uses: trials
SELECT
    record_id,
    f['first_age'].years AS min_age_years,
    f['second_age'].years AS max_age_years,
    coalesce(f['first_age'].years_issue, f['second_age'].years_issue) AS issue_type
FROM trials
