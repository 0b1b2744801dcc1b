"""Fuzz tests on synthetic records: a value with the wrong JSON shape must be treated as null."""

import json
import random

import pytest

from studylake.operators.conform import FULL_RECORD_COLUMNS, conform
from studylake.operators.payloads import with_lookup_id
from tests.builders import (
    STUDY_ID,
    make_flat_record,
    make_nested_record,
    collect_rows,
    make_staging_df,
)

SPONSOR = {"name": "Owl Lab", "class": "OTHER"}
EVENT = {
    "term": "Rash",
    "organSystem": "Skin",
    "stats": [{"numAffected": 2}, {"numAtRisk": 9}],
}
VALID_RECORDS = [
    make_flat_record(
        status="Recruiting",
        enrollment="40",
        conditions="Flu",
        locations="A, B",
        sex="All",
    ),
    make_nested_record(
        status={"overallStatus": "RECRUITING", "startDateStruct": {"date": "2024"}},
        design={
            "studyType": "OBSERVATIONAL",
            "enrollmentInfo": {"count": 40, "type": "ACTUAL"},
        },
        conditions={"conditions": ["Flu", "Gout"]},
        sponsorCollaborators={
            "leadSponsor": SPONSOR,
            "collaborators": [SPONSOR, SPONSOR],
        },
        armsInterventions={"interventions": [{"type": "DRUG", "name": "Tea"}] * 2},
        contactsLocations={
            "locations": [{"facility": "Ward 3", "country": "Utopia"}] * 2
        },
        outcomes={"primaryOutcomes": [{"measure": "Recall", "timeFrame": "A week"}]},
        eligibility={"sex": "ALL", "minimumAge": "18 Years", "healthyVolunteers": True},
    )
    | {
        "hasResults": True,
        "resultsSection": {"adverseEventsModule": {"otherEvents": [EVENT]}},
    },
]
MALFORMED_VALUES = [
    "",
    "x",
    "[x]",
    ' {"a": "[b]"}',
    '\\"[',
    7,
    True,
    None,
    [],
    ["[x"],
    [[{}]],
    {},
    {"[a": [1]},
]


def get_json_shape(value):
    return type(value) if isinstance(value, list | dict) else str


def corrupt_randomly(value, rng):
    if rng.random() < 0.04:
        return rng.choice(MALFORMED_VALUES)
    if isinstance(value, dict):
        return {key: corrupt_randomly(member, rng) for key, member in value.items()}
    return (
        [corrupt_randomly(element, rng) for element in value]
        if isinstance(value, list)
        else value
    )


def nullify_shape_mismatches(value, sound):
    if get_json_shape(value) != get_json_shape(sound):
        return None
    if isinstance(value, dict):
        return {
            key: nullify_shape_mismatches(value[key], sound.get(key)) for key in value
        }
    if isinstance(value, list):
        return [nullify_shape_mismatches(element, sound[0]) for element in value]
    return value


def test_shape_mismatches_are_treated_as_null(spark):
    rng = random.Random(9)
    originals = rng.choices(VALID_RECORDS, weights=[1, 4], k=1500)
    corrupted = [corrupt_randomly(record, rng) for record in originals]
    nullified = map(nullify_shape_mismatches, corrupted, originals)
    corrupted_df, nullified_df = (
        make_staging_df(spark, *map(json.dumps, records))
        for records in (corrupted, nullified)
    )

    columns = [*FULL_RECORD_COLUMNS, "countries", "adverse_events"]
    conformed_rows = conform(corrupted_df, columns).collect()
    assert conformed_rows == conform(nullified_df, columns).collect()
    assert collect_rows(
        with_lookup_id(corrupted_df.select("payload")), "nct_id"
    ) == collect_rows(with_lookup_id(nullified_df.select("payload")), "nct_id")
    for record in conformed_rows:
        assert set(record.countries) == {
            location.country for location in record.locations if location.country
        }


def to_noncanonical_json(value, rng):
    """Serialize to JSON with some duplicate keys, even in unused fields, and 0.5 as ``5.0e-1``."""
    if isinstance(value, list):
        return f"[{', '.join(to_noncanonical_json(element, rng) for element in value)}]"
    if not isinstance(value, dict):
        return "5.0e-1" if value == 0.5 else json.dumps(value)
    members = [
        f"{json.dumps(key)}: {to_noncanonical_json(member, rng)}"
        for key, member in value.items()
    ]
    stale_members = [
        f'{json.dumps(key)}: "old"'
        for key in value
        if get_json_shape(value[key]) is str
    ]
    duplicates = rng.sample(stale_members, len(stale_members) // 2) + [
        '"x": {"a": 1, "a": 2}'
    ] * bool(value)
    return f"{{{', '.join(duplicates + members)}}}"


def replace_random_strings(value, replacement, rng):
    """Recursively replace a random sample of string values with ``replacement``."""
    if isinstance(value, dict):
        return {
            key: replace_random_strings(member, replacement, rng)
            for key, member in value.items()
        }
    if isinstance(value, list):
        return [replace_random_strings(element, replacement, rng) for element in value]
    return replacement if isinstance(value, str) and rng.random() < 0.03 else value


def test_duplicate_keys_and_floats_parse_consistently_across_column_selections(spark):
    rng = random.Random(10)
    corrupted = [
        corrupt_randomly(record, rng)
        for record in rng.choices(VALID_RECORDS, weights=[1, 4], k=600)
    ]
    float_records, string_records = (
        replace_random_strings(corrupted, replacement, random.Random(1))
        for replacement in (0.5, "5.0e-1")
    )
    noncanonical_df = make_staging_df(
        spark, *(to_noncanonical_json(record, rng) for record in float_records)
    )
    expected_df = conform(
        make_staging_df(spark, *map(json.dumps, string_records)),
        [*FULL_RECORD_COLUMNS, "adverse_events"],
    )
    for columns in (
        [],
        ["official_title"],
        ["sponsors"],
        [*FULL_RECORD_COLUMNS, "adverse_events"],
    ):
        actual_df = conform(noncanonical_df, columns)
        assert actual_df.collect() == expected_df.select(actual_df.columns).collect()


@pytest.mark.parametrize("title", ["T", "[18F] T"])
def test_issues_preserve_original_numeric_literals(spark, title):
    literals = ["-1.50", "-1e3", "3000000000.0", "-5.0", "1e999", "-1e999"]
    json_prefix = f'{{"x":{{"a":1,"a":2}}, "nct_id": "{STUDY_ID}", "title": "{title}, 1.50", "enrollment": '
    conformed_df = conform(
        make_staging_df(spark, *(f"{json_prefix}{literal}}}" for literal in literals)),
        ["issues"],
    )
    actual = collect_rows(conformed_df, "brief_title", "issues.raw_value")
    assert actual == [(f"{title}, 1.50", [literal]) for literal in literals]


def test_payload_other_than_single_valid_json_object_is_rejected_as_flat_record(spark):
    valid_json = json.dumps(make_nested_record())
    payloads = [
        valid_json + " x",
        valid_json + "}",
        valid_json * 2,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        valid_json[:-1],
    ]
    payloads += [
        "{'protocolSection':1}",
        valid_json[:-1] + ',"n":01.5}',
        valid_json[:-3] + ',"n":tru}}}',
        "",
    ]
    conformed_df = conform(make_staging_df(spark, *payloads), [])
    assert set(collect_rows(conformed_df, "layout", "rejected")) == {("csv", True)}
