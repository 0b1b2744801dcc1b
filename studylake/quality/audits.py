"""Audit tables for the value and key constraints that a database would enforce but files do not."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from studylake.functions import codes
from studylake.storage.store import Tables

# Maps each link table to its foreign key column and the lookup table that it references.
NAME_FOREIGN_KEYS = {
    "study_conditions": ("condition_id", "conditions"),
    "study_sponsors": ("sponsor_id", "sponsors"),
    "study_locations": ("country_id", "countries"),
}
_PRIMARY_KEYS = {
    "studies": ("nct_id",),
    "conditions": ("condition_id",),
    "sponsors": ("sponsor_id",),
    "countries": ("country_id",),
    "study_conditions": ("nct_id", "condition_id"),
    "study_sponsors": ("nct_id", "sponsor_id", "role"),
    "study_locations": ("location_id",),
    "interventions": ("intervention_id",),
}
_LOG_AND_DETAIL_KEYS = {
    "ingestion_runs": ("run_id",),
    "issue_log": ("staged_id", "field_name", "issue_type"),
    "adverse_events": ("nct_id", "event_term", "is_serious"),
    "outcomes": ("outcome_id",),
    "eligibility": ("nct_id",),
}
_SOURCE_TYPES = ("csv", "json_api", "sql")
_RUN_STATUSES = ("running", "success", "failed")

# Identifies a check as (table name, check name).
_Check = tuple[str, str]


def count_constraint_violations(tables: Tables) -> DataFrame:
    """Count the rows that violate each value constraint, in one pass per table.

    As in SQL, a null satisfies every constraint except NOT NULL.
    """
    table_names = ("studies", "eligibility", "outcomes", "study_sponsors")
    counts = _count_value_violations(tables, table_names)
    return counts.select(col("check_name").alias("rule_name"), "violations")


def count_key_violations(tables: Tables) -> DataFrame:
    """Count duplicate keys, duplicate names and orphaned rows per table and check."""
    unique_keys = {(table, "primary_key"): key for table, key in _PRIMARY_KEYS.items()}
    unique_keys |= {
        (lookup_table, "unique_name"): ("name",)
        for _, lookup_table in NAME_FOREIGN_KEYS.values()
    }
    child_tables = (*NAME_FOREIGN_KEYS, "interventions")
    foreign_keys = {
        (table, "missing_study"): ("nct_id", "studies") for table in child_tables
    }
    foreign_keys |= {
        (table, "missing_name"): target for table, target in NAME_FOREIGN_KEYS.items()
    }
    return _count_key_violations(tables, unique_keys, foreign_keys)


def count_log_and_detail_violations(tables: Tables, runs: DataFrame) -> DataFrame:
    """Count the violations not covered by the other two audits, per table and check.

    Covers the run ledger ``runs`` and the warehouse's issue log, adverse events, outcomes and
    eligibility. Reloading a record duplicates its issues until the log is pruned.
    """
    detail_tables = ("adverse_events", "outcomes", "eligibility")
    audited_tables = {table: tables[table] for table in ("studies", *detail_tables)}
    audited_tables |= {
        "ingestion_runs": runs,
        "issue_log": tables["data_quality_issues"],
    }
    primary_keys = {"studies": _PRIMARY_KEYS["studies"], **_LOG_AND_DETAIL_KEYS}
    foreign_keys = {
        (table, "missing_study"): ("nct_id", "studies") for table in detail_tables
    }
    foreign_keys["issue_log", "missing_run"] = "staged_run_id", "ingestion_runs"
    unique_keys = {(table, "primary_key"): key for table, key in primary_keys.items()}
    key_violations = _count_key_violations(
        audited_tables, unique_keys, foreign_keys
    ).filter("table_name != 'studies'")
    value_violations = _count_value_violations(
        audited_tables, ("ingestion_runs", "issue_log", "adverse_events")
    )
    return key_violations.union(value_violations)


def get_value_rules(table: str) -> dict[str, Column]:
    """Map each of the table's rule names to a predicate that is true for violating rows."""

    def any_null(*columns: str) -> Column:
        return reduce(lambda acc, is_null: acc | is_null, map(isnull, columns))

    def not_in(column: str, allowed: tuple[str, ...]) -> Column:
        return ~col(column).isin(*allowed)

    match table:
        case "studies":
            required = ("nct_id", "brief_title", "first_loaded_at", "last_updated_at")
            return {
                "required": any_null(*required),
                "id_pattern": ~col("nct_id").rlike(rf"^{codes.STUDY_ID_PATTERN}\z"),
                "enrollment": col("enrollment") < 0,
                "enrollment_type": not_in("enrollment_type", codes.ENROLLMENT_TYPES),
                "date_order": col("completion_date") < col("start_date"),
            }
        case "eligibility":
            return {
                "sex": not_in("sex", codes.SEXES),
                "min_age": col("min_age_years") < 0,
                "max_age": col("max_age_years") < 0,
            }
        case "outcomes":
            return {
                "outcome_type": not_in("outcome_type", codes.OUTCOME_TYPES),
                "outcome_required": any_null("outcome_type", "measure"),
            }
        case "study_sponsors":
            return {"role": not_in("role", codes.SPONSOR_ROLES)}
        case "ingestion_runs":
            return {
                "source_type": not_in("source_type", _SOURCE_TYPES),
                "status": not_in("status", _RUN_STATUSES),
            }
        case "issue_log":
            return {"required": any_null("field_name", "issue_type", "action")}
        case "adverse_events":
            return {
                "subjects_affected": col("subjects_affected") < 0,
                "subjects_at_risk": col("subjects_at_risk") < 0,
                "required": any_null("nct_id", "event_term", "is_serious"),
            }
    return {}


def _count_value_violations(tables: Tables, table_names: Sequence[str]) -> DataFrame:
    def audit_table(table: str) -> DataFrame:
        rules = get_value_rules(table).items()
        return _aggregate_violations(
            tables[table], {(table, name): count_if(rule) for name, rule in rules}
        )

    return reduce(DataFrame.union, map(audit_table, table_names))


def _count_key_violations(
    tables: Tables,
    unique_keys: Mapping[_Check, tuple[str, ...]],
    foreign_keys: Mapping[_Check, tuple[str, str]],
) -> DataFrame:
    """Count the violations of all key checks with one scan per table and a single groupBy.

    Each row emits a key value for each check on its table. A foreign key shares its ``domain``
    with the primary key it references, so matching values are grouped together without a join.
    """
    checks = [*unique_keys, *foreign_keys]
    domains = {check: checks.index(check) for check in unique_keys}
    domains |= {
        check: domains[parent, "primary_key"]
        for check, (_, parent) in foreign_keys.items()
    }
    key_columns = {
        **unique_keys,
        **{check: (column,) for check, (column, _) in foreign_keys.items()},
    }

    def build_entry(check: _Check) -> Column:
        value = array(*(col(column).cast("string") for column in key_columns[check]))
        is_applicable = (
            lit(True) if check in unique_keys else isnotnull(key_columns[check][0])
        )
        return struct(
            lit(domains[check]).alias("domain"),
            when(is_applicable, checks.index(check)).alias("check_no"),
            value.alias("value"),
        )

    def explode_entries(table: str) -> DataFrame:
        table_entries = (build_entry(check) for check in checks if check[0] == table)
        return tables[table].select(inline(array(*table_entries)))

    def count_col(check_no: int) -> Column:
        return col(f"uses_{check_no}")

    entries = reduce(
        DataFrame.union,
        map(explode_entries, dict.fromkeys(table for table, _ in checks)),
    )
    counts = (
        count_if(col("check_no") == n).alias(f"uses_{n}") for n in range(len(checks))
    )
    violations = {
        check: count_if(count_col(domains[check]) > 1) for check in unique_keys
    } | {
        check: zeroifnull(
            F.sum(when(count_col(domains[check]) == 0, count_col(checks.index(check))))
        )
        for check in foreign_keys
    }
    return _aggregate_violations(
        entries.groupBy("domain", "value").agg(*counts), violations
    )


def _aggregate_violations(df: DataFrame, counts: Mapping[_Check, Column]) -> DataFrame:
    check_results = (
        struct(
            lit(table).alias("table_name"),
            lit(name).alias("check_name"),
            count.alias("violations"),
        )
        for (table, name), count in counts.items()
    )
    return df.agg(array(*check_results).alias("found")).select(inline("found"))
