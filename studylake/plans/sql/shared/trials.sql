-- uses: trial_values, cleaned
-- Each row of external_trials with its phase label and the readings f of its other fields.
trials AS (
    SELECT record_id, phases.phase, f
    FROM numbered_trials JOIN cleaned USING (id) LEFT JOIN phases USING (id)
    WHERE part = 'study'
)
