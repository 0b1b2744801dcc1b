"""Explicit schemas for every table that the library reads or writes. Schemas are never inferred."""

# The cleaned study fields that a reload overwrites.
STUDY_FIELDS = {
    "brief_title": "string",
    "official_title": "string",
    "study_type": "string",
    "overall_status": "string",
    "phase": "string",
    "enrollment": "int",
    "enrollment_type": "string",
    "start_date": "date",
    "primary_completion_date": "date",
    "completion_date": "date",
    "why_stopped": "string",
    "has_results": "boolean",
}
ELIGIBILITY_FIELDS = {
    "sex": "string",
    "min_age_years": "decimal(5,2)",
    "max_age_years": "decimal(5,2)",
    "healthy_volunteers": "boolean",
}
OUTCOME_FIELDS = {"outcome_type": "string", "measure": "string", "time_frame": "string"}

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


# The exchange format: a folder with one ``<table>.parquet`` file or directory per table.
EXCHANGE_TABLES: dict[str, Schema] = {
    "landing_files": {
        "file_id": "bigint",
        "delivery_id": "bigint",
        "file_path": "string",
        "source_type": "string",
        "received_at": "timestamp",
        "body": "string",
    },
    "external_trials": {
        "record_id": "bigint",
        "nct_id": "string",
        "brief_title": "string",
        "official_title": "string",
        "study_type": "string",
        "overall_status": "string",
        "phase": "string",
        "enrollment": "string",
        "start_date": "string",
        "primary_completion_date": "string",
        "completion_date": "string",
        "conditions": "string",
        "interventions": "string",
        "locations": "string",
        "sponsors": "string",
        "sex": "string",
        "age": "string",
        "minimum_age": "string",
        "healthy_volunteers": "string",
        "last_update_posted": "date",
        "budget": "decimal(12,2)",
        "updated_at": "timestamp",
    },
    "raw_studies": {
        "id": "bigint",
        "run_id": "bigint",
        "source": "string",
        "nct_id": "string",
        "payload": "string",
        "ingested_at": "timestamp",
    },
    "ingestion_runs": {
        "run_id": "bigint",
        "source_name": "string",
        "source_type": "string",
        "started_at": "timestamp",
        "completed_at": "timestamp",
        "status": "string",
        "records_extracted": "int",
        "records_loaded": "int",
        "records_rejected": "int",
        "error_message": "string",
    },
    "studies": {
        "nct_id": "string",
        **STUDY_FIELDS,
        "first_loaded_at": "timestamp",
        "last_updated_at": "timestamp",
        "eligibility": f"struct<{to_ddl(ELIGIBILITY_FIELDS)}>",
        "outcomes": f"array<struct<{to_ddl(OUTCOME_FIELDS)}>>",
    },
    "conditions": {"condition_id": "bigint", "name": "string"},
    "countries": {"country_id": "bigint", "name": "string"},
    "sponsors": {"sponsor_id": "bigint", "name": "string", "agency_class": "string"},
    "study_conditions": {"nct_id": "string", "condition_id": "bigint"},
    "study_sponsors": {"nct_id": "string", "sponsor_id": "bigint", "role": "string"},
    "study_locations": {
        "location_id": "bigint",
        "nct_id": "string",
        "facility": "string",
        "city": "string",
        "state": "string",
        "country_id": "bigint",
    },
    "interventions": {
        "intervention_id": "bigint",
        "nct_id": "string",
        "intervention_type": "string",
        "name": "string",
        "description": "string",
    },
    "vocabulary": {"term_id": "bigint", "term": "string", "synonyms": "array<string>"},
}
EXCHANGE_TABLES["partner_studies"] = EXCHANGE_TABLES["raw_studies"]

STAGING_TABLES: dict[str, Schema] = {
    # ``id`` is the arrival order. ``record_no`` is the record's position in its file or pull.
    # ``first_id`` and ``copies`` are set only by compaction and describe the merged duplicates.
    "raw_studies": {
        **EXCHANGE_TABLES["raw_studies"],
        "delivery_id": "bigint",
        "file_id": "bigint",
        "record_no": "bigint",
        "first_id": "bigint",
        "copies": "bigint",
    },
    # One row per change to a run; the highest ``revision`` is its current state. ``run_key`` is
    # the ID of the file or pull that the run read, and ``staged_in`` the commit with its records.
    # ``is_limited`` marks a run that requested only a subset of its source's records.
    "ingestion_runs": {
        **EXCHANGE_TABLES["ingestion_runs"],
        "records_extracted": "bigint",
        "records_loaded": "bigint",
        "records_rejected": "bigint",
        "run_key": "bigint",
        "first_file_id": "bigint",
        "last_record_id": "bigint",
        "staged_in": "bigint",
        "is_limited": "boolean",
        "revision": "bigint",
    },
    "ingested_files": {
        "file_id": "bigint",
        "run_id": "bigint",
        "file_path": "string",
        "source_type": "string",
        "status": "string",
        "records": "bigint",
    },
    "quarantined_files": {
        "file_id": "bigint",
        "run_id": "bigint",
        "file_path": "string",
        "source_type": "string",
        "error_message": "string",
    },
    # The full text of each quarantined file, in chunks ordered by ``part_no``.
    "quarantined_parts": {
        "file_id": "bigint",
        "run_id": "bigint",
        "part_no": "bigint",
        "text": "string",
    },
}

WAREHOUSE_TABLES: dict[str, Schema] = {
    # ``staged_id`` and ``source`` identify the staged record that the values came from.
    "studies": {
        "nct_id": "string",
        **STUDY_FIELDS,
        "duration_days": "int",
        "first_loaded_at": "timestamp",
        "last_updated_at": "timestamp",
        "load_action": "string",
        "staged_id": "bigint",
        "source": "string",
    },
    "conditions": EXCHANGE_TABLES["conditions"],
    "sponsors": EXCHANGE_TABLES["sponsors"],
    "countries": EXCHANGE_TABLES["countries"],
    "study_conditions": EXCHANGE_TABLES["study_conditions"],
    "study_sponsors": EXCHANGE_TABLES["study_sponsors"],
    "study_locations": EXCHANGE_TABLES["study_locations"],
    "interventions": EXCHANGE_TABLES["interventions"],
    "outcomes": {"outcome_id": "bigint", "nct_id": "string", **OUTCOME_FIELDS},
    "eligibility": {"nct_id": "string", **ELIGIBILITY_FIELDS},
    "adverse_events": {
        "adverse_event_id": "bigint",
        "nct_id": "string",
        "event_term": "string",
        "is_serious": "boolean",
        "organ_system": "string",
        "subjects_affected": "bigint",
        "subjects_at_risk": "bigint",
    },
    # Keyed by ``load_no`` (the warehouse version that logged the issue) and ``issue_no``.
    # ``run_id`` is the run requested for the load, or null for a load of all staged records.
    "data_quality_issues": {
        "load_no": "bigint",
        "issue_no": "bigint",
        "run_id": "bigint",
        "staged_id": "bigint",
        "staged_run_id": "bigint",
        "nct_id": "string",
        "field_name": "string",
        "issue_type": "string",
        "raw_value": "string",
        "action": "string",
        "detected_at": "timestamp",
    },
    "rejected_records": {
        "id": "bigint",
        "run_id": "bigint",
        "nct_id": "string",
        "field_name": "string",
        "issue_type": "string",
        "raw_value": "string",
        "source": "string",
        "payload": "string",
        "detected_at": "timestamp",
    },
    # Rows that a repair deleted from other tables, each stored in full as a JSON object.
    "removed_rows": {
        "table_name": "string",
        "nct_id": "string",
        "reason": "string",
        "row": "string",
    },
    # In the listed tables, rows with this key written before load ``replaced_in`` are superseded.
    "replaced_keys": {
        "key": "string",
        "tables": "array<string>",
        "replaced_in": "bigint",
    },
}
WAREHOUSE_TABLES["archived_issues"] = WAREHOUSE_TABLES["data_quality_issues"]
