-- uses: records
-- One row per data problem of a staged record.
field_checks AS (
    SELECT id, run_id, nct_id, unnest([
        ['enrollment', f['enrollment'].raw,
            if(enrollment IS NULL AND f['enrollment'].text <> '', 'invalid_enrollment', NULL)],
        ['start_date', f['start_date'].raw, f['start_date'].day_issue],
        ['primary_completion_date', f['primary_completion_date'].raw,
            f['primary_completion_date'].day_issue],
        ['completion_date', f['completion_date'].raw, f['completion_date'].day_issue],
        ['completion_date', f['completion_date'].day::VARCHAR,
            if(f['completion_date'].day < start_date, 'completion_before_start', NULL)],
        ['sex', f['sex'].raw,
            if(f['sex'].sex IS NULL AND f['sex'].text <> '', 'unknown_value', NULL)],
        ['enrollment_type', f['enrollment_type'].raw,
            if(f['enrollment_type'].code NOT IN ('ACTUAL', 'ESTIMATED'), 'unknown_value', NULL)],
        ['min_age_years', f['first_age'].raw, if(is_nested, f['first_age'].years_issue, NULL)],
        ['max_age_years', f['second_age'].raw, if(is_nested, f['second_age'].years_issue, NULL)],
        ['age', f['age'].raw,
            if(is_nested, NULL, coalesce(f['first_age'].years_issue, f['second_age'].years_issue))]
    ]) AS found
    FROM accepted
),
issues(id, field_name, issue_type, run_id, nct_id, raw_value, action) AS (
    SELECT
        id, found[1], found[3], run_id, nct_id, found[2],
        if(found[3] = 'partial_date', 'approximated_to_period_start', 'set_null')
    FROM field_checks
    WHERE found[3] IS NOT NULL
    UNION ALL
    SELECT
        id, 'nct_id', 'invalid_nct_id', run_id, NULL, coalesce(f['nct_id'].raw, 'None'),
        'rejected_record'
    FROM records
    WHERE nct_id IS NULL
    UNION ALL
    SELECT id, 'brief_title', 'missing_value', run_id, nct_id, NULL, 'rejected_record'
    FROM records
    WHERE nct_id IS NOT NULL AND brief_title IS NULL
)
