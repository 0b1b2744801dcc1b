-- uses: trials
SELECT record_id, f['minimum_age'].years AS age_years, f['minimum_age'].years_issue AS issue_type
FROM trials
