-- The uncleaned fields of each staged record, from whichever layout it has.
documents AS (
    SELECT *, coalesce(list_contains(json_keys(doc), 'protocolSection'), false) AS is_nested
    FROM (SELECT id, run_id, source, ingested_at, try_cast(payload AS JSON) AS doc FROM raw_studies)
),
sections AS (
    SELECT id, doc, doc -> 'protocolSection' AS p FROM documents WHERE is_nested
),
flat_fields AS (
    SELECT
        id,
        coalesce(doc ->> 'nct_number', doc ->> 'nct_id', doc ->> 'nctid') AS nct_id,
        coalesce(doc ->> 'title', doc ->> 'brief_title', doc ->> 'study_title') AS brief_title,
        doc ->> 'official_title' AS official_title,
        doc ->> 'study_type' AS study_type,
        coalesce(doc ->> 'status', doc ->> 'overall_status', doc ->> 'recruitment')
            AS overall_status,
        coalesce(doc ->> 'phases', doc ->> 'phase') AS phase,
        doc ->> 'enrollment' AS enrollment,
        doc ->> 'start_date' AS start_date,
        doc ->> 'primary_completion_date' AS primary_completion_date,
        doc ->> 'completion_date' AS completion_date,
        coalesce(doc ->> 'conditions', doc ->> 'condition') AS conditions,
        coalesce(doc ->> 'interventions', doc ->> 'intervention') AS interventions,
        coalesce(doc ->> 'locations', doc ->> 'location') AS locations,
        coalesce(
            doc ->> 'sponsor_collaborators', doc ->> '$."sponsor/collaborators"', doc ->> 'sponsors'
        ) AS sponsors,
        coalesce(doc ->> 'gender', doc ->> 'sex') AS sex,
        doc ->> 'age' AS age,
        doc ->> 'last_update_posted' AS posted_date
    FROM documents
    WHERE NOT is_nested
),
nested_fields AS (
    SELECT
        id,
        p ->> '$.identificationModule.nctId' AS nct_id,
        p ->> '$.identificationModule.briefTitle' AS brief_title,
        p ->> '$.identificationModule.officialTitle' AS official_title,
        p ->> '$.designModule.studyType' AS study_type,
        p ->> '$.statusModule.overallStatus' AS overall_status,
        CASE WHEN json_type(p, '$.designModule.phases') <> 'ARRAY'
            THEN p ->> '$.designModule.phases' END AS phase,
        p ->> '$.designModule.enrollmentInfo.count' AS enrollment,
        p ->> '$.designModule.enrollmentInfo.type' AS enrollment_type,
        p ->> '$.statusModule.startDateStruct.date' AS start_date,
        p ->> '$.statusModule.primaryCompletionDateStruct.date' AS primary_completion_date,
        p ->> '$.statusModule.completionDateStruct.date' AS completion_date,
        p ->> '$.statusModule.lastUpdatePostDateStruct.date' AS posted_date,
        p ->> '$.statusModule.whyStopped' AS why_stopped,
        p ->> '$.eligibilityModule.sex' AS sex,
        p ->> '$.eligibilityModule.minimumAge' AS first_age,
        p ->> '$.eligibilityModule.maximumAge' AS second_age,
        p ->> '$.eligibilityModule.healthyVolunteers' AS healthy_volunteers
    FROM sections
)
