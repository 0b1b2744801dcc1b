-- uses: blanks, staged_fields
-- The fields and list entries of staged records as raw_values.
both_layouts AS (
    SELECT * FROM nested_fields
    UNION ALL BY NAME
    SELECT
        *,
        regexp_extract_all(age, '(?i)\d+[\pZ\t-\r\x1c-\x1f\x85]*(year|month|week|day)') AS ages,
        ages[1] AS first_age,
        ages[2] AS second_age
    FROM flat_fields
),
json_lists AS (
    SELECT id, part, entries
    FROM (
        SELECT
            id,
            p -> '$.designModule.phases[*]' AS phase,
            p -> '$.conditionsModule.conditions[*]' AS conditions,
            [(p -> '$.sponsorCollaboratorsModule.leadSponsor')]
                || (p -> '$.sponsorCollaboratorsModule.collaborators[*]') AS sponsors,
            p -> '$.armsInterventionsModule.interventions[*]' AS interventions,
            p -> '$.contactsLocationsModule.locations[*]' AS locations,
            p -> '$.outcomesModule.primaryOutcomes[*]' AS "PRIMARY",
            p -> '$.outcomesModule.secondaryOutcomes[*]' AS "SECONDARY",
            p -> '$.outcomesModule.otherOutcomes[*]' AS "OTHER"
        FROM sections
    ) UNPIVOT (entries FOR part IN (
        phase, conditions, sponsors, interventions, locations, "PRIMARY", "SECONDARY", "OTHER"
    ))
),
json_entries AS (
    SELECT id, part, generate_subscripts(entries, 1) AS place, unnest(entries) AS entry
    FROM json_lists
),
packed_items AS (
    SELECT
        id,
        part,
        row_number() OVER (PARTITION BY id, part ORDER BY place) AS place,
        item,
        string_split(item, ',') AS pieces
    FROM flat_fields UNPIVOT (cell FOR part IN (conditions, sponsors, interventions, locations)),
        unnest(string_split(cell, '|')) WITH ORDINALITY AS items(item, place)
    WHERE trim(item, (FROM blanks)) <> ''
),
all_entries AS (
    SELECT
        id,
        part,
        place,
        if(part IN ('phase', 'conditions'), json_object('name', entry), entry) AS entry
    FROM json_entries
    UNION ALL
    SELECT id, part, place, CASE
        WHEN part = 'locations' THEN json_object(
            'facility', pieces[1],
            'city', pieces[2:][-3],
            'state', pieces[2:][-2],
            'country', pieces[2:][-1]
        )
        WHEN part = 'interventions' AND contains(item, ':')
            THEN to_json(regexp_extract(item, '(?s)^([^:]*):(.*)', ['type', 'name']))
        ELSE json_object('name', item)
    END
    FROM packed_items
),
raw_values AS (
    SELECT id, 'study' AS part, 0 AS place, field, raw
    FROM both_layouts UNPIVOT INCLUDE NULLS (raw FOR field IN (
        nct_id, brief_title, official_title, study_type, overall_status, enrollment,
        enrollment_type, start_date, primary_completion_date, completion_date, posted_date,
        why_stopped, sex, age, first_age, second_age, healthy_volunteers
    ))
    UNION ALL
    SELECT id, 'phase', place, 'name', token
    FROM both_layouts, unnest(string_split(phase, '|')) WITH ORDINALITY AS tokens(token, place)
    WHERE trim(phase, (FROM blanks)) <> ''
    UNION ALL
    SELECT id, part, place, field, entry ->> field
    FROM (SELECT *, unnest(list_distinct(json_keys(entry) || ['name'])) AS field FROM all_entries)
    WHERE json_type(entry) = 'OBJECT'
)
