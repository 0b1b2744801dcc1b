-- uses: records
-- The list entries and the eligibility of accepted records.
entries AS (
    SELECT cleaned.*, nct_id, if(is_nested, NULL, '') AS empty_piece
    FROM cleaned JOIN accepted USING (id)
),
staged_conditions AS (
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY min(place))::INT AS ordinal, nct_id, name
    FROM (SELECT id, nct_id, place, f['name'].title AS name FROM entries WHERE part = 'conditions')
    WHERE name IS NOT NULL
    GROUP BY id, nct_id, name
),
staged_sponsors AS (
    SELECT
        id,
        row_number() OVER (PARTITION BY id ORDER BY place)::INT AS ordinal,
        nct_id,
        f['name'].text AS name,
        f['class'].code AS agency_class,
        if(place = 1, 'LEAD', 'COLLABORATOR') AS role
    FROM entries
    WHERE part = 'sponsors' AND name IS NOT NULL
),
staged_interventions AS (
    SELECT
        id,
        row_number() OVER (PARTITION BY id ORDER BY place)::INT AS ordinal,
        nct_id,
        f['type'].code AS intervention_type,
        f['name'].text AS name,
        f['description'].text AS description
    FROM entries
    WHERE part = 'interventions' AND name IS NOT NULL
),
staged_locations AS (
    SELECT
        id,
        row_number() OVER (PARTITION BY id ORDER BY place)::INT AS ordinal,
        nct_id,
        coalesce(f['facility'].text, empty_piece) AS facility,
        coalesce(f['city'].text, if(f['city'].raw IS NULL, NULL, empty_piece)) AS city,
        coalesce(f['state'].text, if(f['state'].raw IS NULL, NULL, empty_piece)) AS state,
        coalesce(f['country'].title, if(f['country'].raw IS NULL, NULL, empty_piece)) AS country
    FROM entries
    WHERE part = 'locations'
),
staged_outcomes AS (
    SELECT
        id,
        row_number() OVER (PARTITION BY id ORDER BY part = 'OTHER', part, place)::INT AS ordinal,
        nct_id,
        part AS outcome_type,
        f['measure'].text AS measure,
        f['timeFrame'].text AS time_frame
    FROM entries
    WHERE part IN ('PRIMARY', 'SECONDARY', 'OTHER') AND measure IS NOT NULL
),
staged_eligibility AS (
    SELECT
        id,
        nct_id,
        f['sex'].sex AS sex,
        f['first_age'].years AS min_age_years,
        f['second_age'].years AS max_age_years,
        f['healthy_volunteers'].flag AS healthy_volunteers
    FROM accepted
    WHERE if(
        is_nested,
        len(json_keys(doc, '$.protocolSection.eligibilityModule')) > 0,
        f['sex'].raw IS NOT NULL OR f['age'].raw IS NOT NULL
    )
)
