"""End-to-end CLI tests, from file ingestion to reporting, using synthetic input files."""

import logging

import pytest

from studylake.cli import main
from tests.builders import OTHER_STUDY_ID, STUDY_ID, make_nested_record, make_api_page


@pytest.fixture
def run(lake, capsys):
    """Yield a helper that runs a command on the initially empty lake and returns (exit code, stdout)."""

    def run_command(*args):
        path_args = ["--staging", lake.staging.root, "--warehouse", lake.warehouse.root]
        return main([*path_args, *map(str, args)]), capsys.readouterr().out

    yield run_command
    logging.getLogger("studylake").setLevel(logging.NOTSET)


def test_runs_all_stages_end_to_end(run, tmp_path):
    (tmp_path / "export.csv").write_text(
        f"NCT Number,Title,Conditions\n{STUDY_ID},Sleep,gout\nbad,,"
    )
    (tmp_path / "pull").mkdir()
    gout_record = make_nested_record(
        OTHER_STUDY_ID, conditions={"conditions": ["GOUT"]}
    )
    (tmp_path / "pull" / "1.json").write_text(
        make_api_page(make_nested_record(), gout_record)
    )

    assert run("ingest-csv", tmp_path / "export.csv")[0] == 0
    assert run("search-api", tmp_path / "pull", "--condition", "gout")[0] == 0
    assert "nct_id: invalid_nct_id" in run("validate")[1]
    assert "invalid_nct_id" not in run("validate", "--run-id", 2)[1]
    assert run("process") == (0, "2 loaded, 1 rejected, 1 issues logged\n")
    assert "|Gout|2|100.0|" in run("report", "--name", "conditions")[1].replace(" ", "")
    assert run("prune-issues")[0] == 0
    assert "studies.added" in run("compact")[1]
    assert "|issue_log|missing_run|0|" in run("audit")[1].replace(" ", "")
    assert run("repair", tmp_path / "repaired")[0] == 0


def test_ingest_api_stages_all_records_and_logs_progress(run, tmp_path, caplog):
    (tmp_path / "pull").mkdir()
    (tmp_path / "pull" / "1.json").write_text(
        make_api_page(*[make_nested_record()] * 1500)
    )
    assert run("ingest-api", tmp_path / "pull")[0] == 0
    assert "ingest: staged 1500 records in 1 runs, of which 0 failed" in caplog.messages


def test_init_imports_existing_tables(run, lake, data_dir):
    assert run("init", "--from-tables", data_dir / "sf0.001")[0] == 0
    source_df = lake.warehouse.spark.read.parquet(
        str(data_dir / "sf0.001" / "studies.parquet")
    )
    assert lake.warehouse.read("studies").count() == source_df.count()
    assert (
        lake.warehouse.read("eligibility").count()
        == source_df.dropna(subset="eligibility").count()
    )
    assert not lake.staging.records().isEmpty() and not lake.staging.runs().isEmpty()


def test_failures_return_exit_code_one(run, tmp_path):
    (tmp_path / "cut.csv").write_text('a\n"cut off')
    assert run("ingest-csv", tmp_path / "cut.csv")[0] == 1
    assert run("ingest-csv", tmp_path / "absent.csv")[0] == 1
    assert run("ingest-sql", "jdbc:derby:memory:absent", "SELECT * FROM trials")[0] == 1
