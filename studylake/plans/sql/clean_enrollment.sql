-- uses: trials
SELECT
    record_id,
    f['enrollment'].people AS enrollment,
    if(enrollment IS NULL AND f['enrollment'].text <> '', 'invalid_enrollment', NULL) AS issue_type
FROM trials
