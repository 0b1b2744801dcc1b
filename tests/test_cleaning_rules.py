"""Value-level tests for the cleaning rules. The invalid values are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from studylake.functions import dates, quantities, text
from studylake.operators import cleaning
from tests.builders import collect_rows

WIDE_SPACE = chr(0x3000)
NO_BREAK_SPACE = chr(0xA0)
ZERO_WIDTH_SPACE = chr(0x200B)


@pytest.fixture
def check(spark):
    """Return a helper that asserts a transform maps each key of ``cases`` to its value."""

    def assert_cases(transform, cases):
        input_df = spark.createDataFrame(
            [(raw, raw) for raw in cases], "raw string, value string"
        )
        results = {
            raw: outputs for raw, *outputs in transform(input_df, "value").collect()
        }
        assert {
            raw: tuple(r) if len(r) > 1 else r[0] for raw, r in results.items()
        } == cases

    return assert_cases


def as_df_transform(column_fn):
    return lambda df, column: df.withColumn(column, column_fn(col(column)))


def test_whitespace_trimming_matches_python_strip(check):
    spaces = [chr(code) for code in range(0x3100) if chr(code).isspace()]
    assert text.WHITESPACE_CHARS == "".join(spaces)
    padded = {f"{space}a{space}b{space}": f"a{space}b" for space in spaces}
    check(cleaning.trim_text, padded | dict.fromkeys(spaces))
    check(as_df_transform(text.trim), padded)


def test_text_is_trimmed_and_blank_becomes_null(check):
    long_text = "x" + " " * 200_000 + "y"
    cases = {None: None, "": None, " x ": "x", ZERO_WIDTH_SPACE: ZERO_WIDTH_SPACE}
    check(cleaning.trim_text, cases | {f" {long_text} ": long_text})


def test_normalize_study_ids(check):
    valid = dict.fromkeys(
        ["NCT01234567", f"{WIDE_SPACE}nCt01234567\n"], ("NCT01234567", None)
    )
    invalid = [None, " ", "NCT0123456", "NCT012345678", "NCT 1234567", "NCT0123456７"]
    invalid.append("see NCT01234567")
    check(
        cleaning.normalize_study_ids,
        valid | dict.fromkeys(invalid, (None, "invalid_nct_id")),
    )


def test_parse_dates(check):
    full_dates = [
        "2021-07-09",
        " 2021-7-9\t",
        "July 9, 2021",
        f"jULY{NO_BREAK_SPACE} 09,\n2021",
    ]
    invalid = [
        *(
            "2021-02-29",
            "2021-13",
            "2021-00",
            "February 30, 2020",
            "0000",
            "21",
            "+12021",
        ),
        *(
            "Jul 2021",
            "July 9 2021",
            "July 9,2021",
            "09/07/2021",
            "20210709",
            "2021-07-09 10:00",
        ),
    ]
    cases = {
        **dict.fromkeys(full_dates, (date(2021, 7, 9), None)),
        **dict.fromkeys(["2021-07", "july 2021"], (date(2021, 7, 1), "partial_date")),
        **dict.fromkeys(invalid, (None, "invalid_date")),
        **dict.fromkeys([None, "", WIDE_SPACE], (None, None)),
        "2021": (date(2021, 1, 1), "partial_date"),
        "0001": (date(1, 1, 1), "partial_date"),
        "1582-10-10": (date(1582, 10, 10), None),
        "2020-02-29": (date(2020, 2, 29), None),
    }
    check(cleaning.parse_dates, cases)


def test_parse_enrollments(check):
    counts = {"75.7": 75, "2e2": 200, "1_200": 1200, "-0.4": 0, "+.5": 0, " 5. ": 5}
    counts |= {"2147483647.9": 2147483647, None: None, " ": None}
    invalid = [
        "-1",
        "1,250",
        "75d",
        "0x1F",
        "N/A",
        "nan",
        "inf",
        "2147483648",
        "1e999",
        "1__0",
        "７",
    ]
    cases = {raw: (count, None) for raw, count in counts.items()}
    check(
        cleaning.parse_enrollments,
        cases | dict.fromkeys(invalid, (None, "invalid_enrollment")),
    )


def test_normalize_phases(check):
    cases = {
        "Phase 3|phase_2|PHASE3": "PHASE2/PHASE3",
        "Phase 2/Phase 1": "PHASE2/PHASE1",
        "Phase 1|early phase 1": "EARLY_PHASE1/PHASE1",
        "N/A|Phase 4|": "PHASE4",
        "Pilot": "PILOT",
        **dict.fromkeys(["Not Applicable", "n/a|None", "|", "_"], "NA"),
        **dict.fromkeys([None, " "]),
    }
    check(cleaning.normalize_phases, cases)


def test_normalize_enums(check):
    cases = {
        "Active, not recruiting": "ACTIVE_NOT_RECRUITING",
        "N/A": "N_A",
        "_a_ b_": "A__B",
    }
    check(cleaning.normalize_enums, cases | {"-": "", " ": None, None: None})


def test_parse_ages(check):
    years = {
        "21 Years": "21",
        "1.5 months": "0.12",
        "219 Hours": "0.03",
        "3weeks old": "0.06",
    }
    cases = {
        **{raw: (Decimal(age), None) for raw, age in years.items()},
        **dict.fromkeys([None, "", " n/a ", "None"], (None, None)),
        **dict.fromkeys(
            ["21", "-1 Years", ".5 Years", "999.999 Years"], (None, "invalid_age")
        ),
        f"{'9' * 400} Days": (None, "invalid_age"),
    }
    check(cleaning.parse_ages, cases)


def test_age_rounding_uses_exact_floating_point_value(check):
    amounts = [*map(str, range(3000)), *(f"{n / 1000:.3f}" for n in range(5, 3000, 10))]
    cases = {}
    for unit, units_per_year in quantities.UNITS_PER_YEAR.items():
        for amount in amounts:
            years = Decimal(float(amount) / units_per_year).quantize(Decimal("0.01"))
            cases[f"{amount} {unit}"] = (
                (years, None) if years < 1000 else (None, "invalid_age")
            )
    check(cleaning.parse_ages, cases)


def test_age_range_bounds_are_parsed_by_position(check):
    cases = {
        "6 Months to 17 Years (Child), 3 days": (Decimal("0.5"), 17, None),
        "up to 17 Years": (17, None, None),
        "1.5 Years": (5, None, None),
        "2 years to 1200 YEARS": (2, None, "invalid_age"),
        **dict.fromkeys([None, "Adult", "12 Hours"], (None, None, None)),
    }
    check(lambda df, column: cleaning.parse_age_range(df, column).drop(column), cases)


def test_normalize_sexes(check):
    valid = {
        " all": "ALL",
        "m": "MALE",
        "F": "FEMALE",
        "Female": "FEMALE",
        "": None,
        None: None,
    }
    cases = {raw: (sex, None) for raw, sex in valid.items()}
    check(cleaning.normalize_sexes, cases | {"Both": (None, "unknown_value")})


def test_parse_flags(check):
    cases = {
        **dict.fromkeys(["true", " Y", "1", "Accepts Healthy Volunteers"], True),
        **dict.fromkeys(["No", "f", "0"], False),
        **dict.fromkeys(["perhaps", "", None]),
    }
    check(cleaning.parse_flags, cases)


def test_title_case_matches_python(check):
    names = ["ABQ-2x/dor's lesion of éva", "h1n1", "β-CELL  診療所x", ""]
    names += ["ǆa ßb ﬁx", "ΟΔΟΣ", "İSTANBUL"]
    check(
        as_df_transform(text.title_case),
        {name: name.title() for name in names} | {None: None},
    )


def test_split_pipe_delimited_preserves_order_and_duplicates(check):
    cases = {f" b, c |{WIDE_SPACE}|a|a|": ["b, c", "a", "a"], "||": [], None: []}
    check(as_df_transform(text.split_pipe_delimited), cases)


def test_completion_date_before_start_becomes_null(spark):
    start = date(2021, 7, 9)
    before_start = date(2021, 7, 1)
    date_ranges = [(start, before_start), (start, start), (None, before_start)]
    validated_df = cleaning.validate_date_order(
        spark.createDataFrame(date_ranges, "start_date date, completion_date date")
    )
    assert collect_rows(
        validated_df, "completion_date", "duration_days", "date_order_issue"
    ) == [
        (None, None, "completion_before_start"),
        (start, 0, None),
        (before_start, None, None),
    ]


def test_ratios_round_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(5, 2), (-5, 2), (7, 3), (0, 4), (1, 0)], "a long, b long"
    )
    rounded_df = df.select(quantities.rounded_ratio(df.a, df.b))
    assert collect_rows(rounded_df) == [(3,), (-3,), (2,), (0,), (None,)]


def test_utc_helpers_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2026, 1, 31, 23, 5, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 120000, tzinfo=UTC),
        # This wall-clock time does not exist in the session time zone: it falls in the DST gap.
        datetime(2025, 9, 28, 2, 30, tzinfo=UTC),
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "at timestamp")
    converted_df = df.select(dates.utc_date("at"), dates.format_timestamp_utc(df.at))
    assert collect_rows(converted_df) == [(ts.date(), str(ts)) for ts in timestamps]
