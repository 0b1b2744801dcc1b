"""Tests for conforming raw payloads into clean records. All test data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from studylake.operators.conform import FULL_RECORD_COLUMNS, conform, unnest
from studylake.operators.payloads import raw, with_lookup_id, with_raw_fields
from tests.builders import (
    STUDY_ID,
    make_flat_record,
    make_nested_record,
    collect_rows,
    make_staging_df,
)


@pytest.fixture
def column_of(spark):
    """Conform payloads and return one column, with structs as tuples."""

    def collect_column(column, *payloads):
        requested_columns = [column] if column in FULL_RECORD_COLUMNS else []
        return [
            row[column]
            for row in conform(
                make_staging_df(spark, *payloads), requested_columns
            ).collect()
        ]

    return collect_column


def test_api_and_csv_layouts_conform_to_same_record(spark):
    api_payload = make_nested_record(
        " nct00000001",
        status={
            "overallStatus": "NOT_YET_RECRUITING",
            "startDateStruct": {"date": "2024-03-05"},
            "completionDateStruct": {"date": "2025-01-20"},
        },
        design={"phases": ["PHASE2", "PHASE1"], "enrollmentInfo": {"count": 40}},
        conditions={"conditions": ["INSOMNIA", None, " insomnia ", "Apnea, Central"]},
        sponsorCollaborators={
            "leadSponsor": {"name": "Owl Lab"},
            "collaborators": [{"name": "B"}],
        },
        armsInterventions={"interventions": [{"type": "DRUG", "name": "Tea: green"}]},
        contactsLocations={
            "locations": [{"facility": "Ward 3", "country": "new utopia"}]
        },
        eligibility={
            "sex": "FEMALE",
            "minimumAge": "6 Months",
            "maximumAge": "40 Years",
        },
    )
    csv_payload = make_flat_record(
        status="Not yet recruiting",
        start_date="March 5, 2024",
        completion_date="January 20, 2025",
        phases="Phase 1|Phase 2",
        enrollment="40.0",
        conditions="insomnia||Apnea, central|Insomnia",
        sponsors="|Owl Lab| B",
        interventions="Drug: Tea: green",
        locations="Ward 3, NEW UTOPIA",
        gender="F",
        age="6 Months to 40 Years",
    )
    expected = {
        "rejected": False,
        "nct_id": STUDY_ID,
        "overall_status": "NOT_YET_RECRUITING",
        "phase": "PHASE1/PHASE2",
        "enrollment": 40,
        "start_date": date(2024, 3, 5),
        "completion_date": date(2025, 1, 20),
        "has_results": False,
        "conditions": ["Insomnia", "Apnea, Central"],
        "sponsors": [("Owl Lab", None, "LEAD"), ("B", None, "COLLABORATOR")],
        "interventions": [("DRUG", "Tea: green", None)],
        "locations": [("Ward 3", None, None, "New Utopia")],
        "outcomes": [],
        "eligibility": ("FEMALE", Decimal("0.5"), 40, None),
        "issues": [],
    }
    records = (
        conform(make_staging_df(spark, api_payload, csv_payload))
        .select(*expected)
        .collect()
    )
    assert [record.asDict() for record in records] == [expected, expected]


def test_layout_detection_uses_only_top_level_key(column_of):
    escaped_key = '{"' + "\\u0070" + 'rotocolSection": null}'
    nested_payloads = [
        make_nested_record(),
        {"protocolSection": None},
        {"protocolSection": 5},
        escaped_key,
    ]
    flat_payloads = [
        {},
        {"a": make_nested_record()},
        {"title": "protocolSection"},
        {"ProtocolSection": {}},
        "[1",
        "",
    ]
    assert (
        column_of("layout", *nested_payloads, *flat_payloads)
        == ["api"] * 4 + ["csv"] * 6
    )


def test_rejected_record_has_one_issue_and_no_child_data(spark):
    payloads = [
        make_flat_record(" NCT1 ", " ", enrollment="lots", conditions="Flu", sex="All"),
        make_flat_record(title="\t", enrollment="lots", conditions="Flu", sex="All"),
        {**make_flat_record(), "protocolSection": None},
        '{"nct_id": "NCT00000001", "title": "cut off',
    ]
    conformed_df = conform(
        make_staging_df(spark, *payloads), ["issues", "conditions", "eligibility"]
    )
    missing_id_row = (
        None,
        [("nct_id", "invalid_nct_id", "None", "rejected_record")],
        [],
        None,
    )
    assert collect_rows(
        conformed_df.filter("rejected"), "nct_id", "issues", "conditions", "eligibility"
    ) == [
        (None, [("nct_id", "invalid_nct_id", " NCT1 ", "rejected_record")], [], None),
        (
            STUDY_ID,
            [("brief_title", "missing_value", None, "rejected_record")],
            [],
            None,
        ),
        missing_id_row,
        missing_id_row,
    ]


def test_each_issue_type_is_logged_with_raw_value(column_of):
    api_payload = make_nested_record(
        status={
            "startDateStruct": {"date": "2024-03-05"},
            "primaryCompletionDateStruct": {"date": " later "},
            "completionDateStruct": {"date": "March 2024"},
        },
        design={"enrollmentInfo": {"count": -3, "type": "-"}},
        eligibility={"sex": "any", "minimumAge": 18, "maximumAge": "1000 Years"},
    )
    assert column_of(
        "issues", api_payload, make_flat_record(age="1 Year to 5000 Years")
    ) == [
        [
            ("enrollment", "invalid_enrollment", "-3", "set_null"),
            ("primary_completion_date", "invalid_date", " later ", "set_null"),
            (
                "completion_date",
                "partial_date",
                "March 2024",
                "approximated_to_period_start",
            ),
            ("completion_date", "completion_before_start", "2024-03-01", "set_null"),
            ("enrollment_type", "unknown_value", "-", "set_null"),
            ("sex", "unknown_value", "any", "set_null"),
            ("min_age_years", "invalid_age", "18", "set_null"),
            ("max_age_years", "invalid_age", "1000 Years", "set_null"),
        ],
        [("age", "invalid_age", "1 Year to 5000 Years", "set_null")],
    ]


def test_field_aliases_coalesce_to_first_non_null(spark):
    payloads = [
        {"status": None, "overall_status": "b", "recruitment": "c"},
        {"status": "", "overall_status": "b"},
        {"status": ["misshapen"], "recruitment": False},
        {"Status": "a"},
    ]
    fields_df = with_raw_fields(make_staging_df(spark, *payloads), ["overall_status"])
    assert collect_rows(fields_df, raw("overall_status")) == [
        ("b",),
        ("",),
        ("false",),
        (None,),
    ]


def test_json_like_strings_are_preserved(spark):
    titles = ["[18F] Scan", '{"a": 1}', '  ["x"]', 'say "[no]"', "ends in \\", "[]"]
    payloads = [make_flat_record(title=title, status="[x]") for title in titles]
    payloads += [
        '{"title": "' + "\\u005b" + 'escaped]"}',
        make_flat_record(title=["a"]),
        make_flat_record(title={"a": 1}),
    ]
    fields_df = with_raw_fields(
        make_staging_df(spark, *payloads), ["brief_title", "overall_status"]
    )
    assert collect_rows(fields_df, raw("brief_title")) == [
        (title,) for title in (*titles, "[escaped]", None, None)
    ]


def test_malformed_value_does_not_affect_other_fields(spark):
    payload = make_nested_record(
        contactsLocations={
            "locations": ["text", {"city": ["x"], "state": 7}, [{}], None, {}]
        },
        status="COMPLETED",
        conditions={"conditions": "Flu"},
        design={"enrollmentInfo": [], "studyType": "Observational"},
        eligibility=["ALL"],
    )
    conformed_df = conform(make_staging_df(spark, payload))
    assert collect_rows(
        conformed_df, "locations", "overall_status", "conditions", "study_type"
    ) == [
        ([(None, None, "7", None), (None, None, None, None)], None, [], "OBSERVATIONAL")
    ]
    assert collect_rows(conformed_df, "rejected", "eligibility", "issues") == [
        (False, None, [])
    ]


def test_nested_phases_accept_array_or_string(column_of):
    raw_phases = [["Phase 2|Phase 1"], "Phase 2|Phase 1", [None], [], {"a": 1}, 3]
    phases = column_of(
        "phase", *(make_nested_record(design={"phases": value}) for value in raw_phases)
    )
    assert phases == ["PHASE2|PHASE1", "PHASE1/PHASE2", "NA", None, None, "3"]


def test_has_results_requires_boolean_true_in_nested_layout(column_of):
    payloads = [
        make_nested_record() | {"hasResults": value}
        for value in (True, False, "true", 1, None)
    ]
    assert (
        column_of("has_results", *payloads, make_flat_record(hasResults=True))
        == [True] + [False] * 5
    )


def test_blank_lead_sponsor_is_not_replaced_by_collaborator(column_of):
    collaborators = [None, {"name": " Owl Lab ", "class": "other gov"}]
    leads = ({"name": ""}, None)
    modules = [{"leadSponsor": lead, "collaborators": collaborators} for lead in leads]
    sponsors = column_of(
        "sponsors",
        *(make_nested_record(sponsorCollaborators=module) for module in modules)
    )
    assert sponsors == [[("Owl Lab", "OTHER_GOV", "COLLABORATOR")]] * 2


def test_flat_interventions_split_on_first_colon(column_of):
    raw_interventions = "Walking| : Rest|Drug: |Diet plan:a:b"
    (actual,) = column_of(
        "interventions", make_flat_record(interventions=raw_interventions)
    )
    assert actual == [
        (None, "Walking", None),
        (None, "Rest", None),
        ("DIET_PLAN", "a:b", None),
    ]


def test_flat_location_parts_are_parsed_from_the_right(column_of):
    (actual,) = column_of(
        "locations", make_flat_record(locations="A|A, b|A, B, c|A, Inc., B, C, d|, ,")
    )
    assert actual == [
        ("A", None, None, None),
        ("A", None, None, "B"),
        ("A", None, "B", "C"),
        ("A", "B", "C", "D"),
        ("", None, "", ""),
    ]


def test_outcomes_are_numbered_across_outcome_types(spark):
    module = {
        "otherOutcomes": [{"measure": "Mood"}],
        "primaryOutcomes": [
            {"measure": " "},
            None,
            {"measure": "Recall", "timeFrame": " "},
        ],
    }
    outcomes_df = unnest(
        conform(
            make_staging_df(spark, make_nested_record(outcomes=module)), ["outcomes"]
        ),
        "outcomes",
    )
    assert collect_rows(outcomes_df) == [
        (1, STUDY_ID, "PRIMARY", "Recall", None),
        (2, STUDY_ID, "OTHER", "Mood", None),
    ]


def test_any_eligibility_field_produces_eligibility_row(column_of):
    present = [
        make_nested_record(eligibility={"stdAges": ["ADULT"]}),
        make_nested_record(eligibility={"sex": None}),
    ]
    present += [
        make_nested_record(title="[x]", eligibility={"other": {}}),
        make_flat_record(sex=""),
    ]
    absent = [
        make_nested_record(eligibility={}),
        make_nested_record(),
        make_flat_record(sex=None),
        make_nested_record() | {"sex": "All"},
    ]
    assert column_of("eligibility", *present, *absent) == [(None,) * 4] * 4 + [None] * 4


def test_lookup_id_is_trimmed_but_not_validated(spark):
    payloads = [
        {"nct_id": "", "nct_number": " x1 "},
        make_nested_record(" nct7"),
        {"nctid": " "},
        {"a": 1},
    ]
    records_df = with_lookup_id(make_staging_df(spark, *payloads).select("payload"))
    assert collect_rows(records_df, "nct_id") == [("x1",), ("nct7",), ("",), (None,)]
