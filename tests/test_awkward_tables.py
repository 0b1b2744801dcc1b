"""Tests for jobs on synthetic tables that are skewed, full of ties and nulls, or empty.

Jobs are planned as if the tables were large, so that skewed groups are actually split.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from studylake.plans.sql import get_job_sql
from studylake.schemas import EXCHANGE_TABLES
from tests.builders import (
    BASE_TIMESTAMP,
    make_flat_record,
    make_nested_record,
    make_staging_rows,
    make_study_id,
    make_exchange_df,
)
from tests.comparison import assert_matches_sql, find_job

JOBS_WITH_GROUPING = [
    "active_studies_by_month",
    "audit_constraints",
    "audit_keys",
    "competing_studies",
    "condition_pairs",
    "duplicate_registrations",
    "eligibility_age_coverage",
    "enrollment_outliers",
    "export_study_documents",
    "report_timeline",
    "run_alerts",
    "similar_title_groups",
    "similar_titles",
    "sponsor_portfolio",
    "status_at_month_end",
    "study_lineage",
    "study_status_history",
    "time_to_completion",
    "top_conditions_by_country",
]
JOBS_WITH_STEPS = [
    "condition_pairs",
    "eligibility_age_coverage",
    "ingest_updated_since",
    "process_one_run",
    "similar_title_groups",
    "study_status_history",
    "validate_staged",
]
STATUSES = ["COMPLETED", "COMPLETED", "RECRUITING", "TERMINATED", "UNKNOWN", None]


class SkewedTableGenerator:
    """Generate random rows in which one hot value makes up about a third of each key column."""

    def __init__(self):
        self.rng = random.Random(8)

    def pick(self, *values):
        return self.rng.choice(values)

    def key(self, cardinality):
        return self.pick(
            0, self.rng.randrange(cardinality), self.rng.randrange(cardinality)
        )

    def day(self):
        return self.pick(
            None, *[date(2020, 1, 31) + timedelta(days=29 * self.key(30))] * 9
        )

    def instant(self):
        return BASE_TIMESTAMP + timedelta(hours=300 * self.key(20))

    def study(self, study_number):
        words = self.rng.sample("a b c d e f g H Ï 1".split(), self.pick(0, 6, 7, 8))
        ages = (
            self.pick(None, *map(Decimal, ("-1", "0.5", "18", "100.01")))
            for _ in range(2)
        )
        return {
            "nct_id": make_study_id(study_number),
            "brief_title": self.pick(
                "a b c d e f g", " ".join(words), ", ".join(words) + "?"
            ),
            "study_type": self.pick(None, "INTERVENTIONAL"),
            "overall_status": self.pick(*STATUSES),
            "phase": self.pick(None, "NA", "NA", "UNKNOWN"),
            "enrollment": self.pick(None, -4, 2**31 - 1, *range(12)),
            "start_date": self.day(),
            "completion_date": self.day(),
            "has_results": self.pick(None, True, False),
            "first_loaded_at": BASE_TIMESTAMP,
            "last_updated_at": self.instant(),
            "eligibility": self.pick(
                None, (self.pick(None, "ALL", "MALE", "x"), *ages, None)
            ),
            "outcomes": self.pick(
                None, [None, (None, None, None), ("x", "Recall", None)]
            ),
        }

    def record(self, record_id):
        nct_id = make_study_id(self.key(40))
        status = (
            "COMPLETED"
            if nct_id == make_study_id(1) or record_id % 8
            else self.pick(*STATUSES)
        )
        payload_variants = make_flat_record(nct_id, status=status), make_nested_record(
            nct_id, status={"overallStatus": status}
        )
        payload = self.pick(
            *payload_variants * 4,
            make_flat_record(make_study_id(1), status="COMPLETED"),
            {},
        )
        source = self.pick("api:a", "csv:b")
        return make_staging_rows(
            payload, first_id=record_id, source=source, ingested_at=self.instant()
        )[0]

    def run(self, run_id):
        return {
            "run_id": run_id,
            "source_name": f"csv:{self.key(4)}",
            "source_type": "csv",
            "started_at": self.instant(),
            "status": self.pick("running", "failed", *["success"] * 4),
            "records_loaded": self.pick(None, 0, 10, 90, 100, 2**31 - 1),
        }

    def all_tables(self):
        def random_study_id():
            return make_study_id(self.key(210))

        roles = ("LEAD", "COLLABORATOR", "FUNDER")
        row_ids = range(600)
        return {
            "studies": map(self.study, range(200)),
            "raw_studies": map(self.record, row_ids),
            "ingestion_runs": map(self.run, range(300)),
            "conditions": ((n, f"Condition {n}") for n in range(28)),
            "countries": ((n, f"Country {n}") for n in range(4)),
            "sponsors": (
                (n, f"Sponsor {n % 30}", self.pick(None, "FED")) for n in range(38)
            ),
            "study_conditions": ((random_study_id(), self.key(30)) for _ in row_ids),
            "study_sponsors": (
                (random_study_id(), self.key(40), self.pick(*roles)) for _ in row_ids
            ),
            "study_locations": (
                (n, random_study_id(), None, None, None, self.pick(None, self.key(5)))
                for n in row_ids
            ),
            "interventions": (
                (n, random_study_id(), None, f"D{self.key(9)}", None) for n in row_ids
            ),
        }


def write_input_tables(spark, folder, rows_by_table):
    for name in EXCHANGE_TABLES:
        df = make_exchange_df(spark, name, rows_by_table.get(name, []))
        df.coalesce(2).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def awkward_folder(spark, tmp_path_factory):
    return write_input_tables(
        spark, tmp_path_factory.mktemp("awkward"), SkewedTableGenerator().all_tables()
    )


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return write_input_tables(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", JOBS_WITH_STEPS)
def test_job_matches_sql_on_empty_tables(spark, empty_folder, name):
    assert_matches_sql(
        find_job(name)(spark, empty_folder), get_job_sql(name), empty_folder
    )
