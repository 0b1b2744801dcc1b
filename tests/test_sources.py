"""Tests for parsing CSV exports and API pages. All files, including corrupt ones, are synthetic."""

import csv
import io
import json
import random

import pytest

from studylake.sources import api_pages, csv_exports
from studylake.sources.large_csv import read_in_parts
from tests.builders import make_file_rows, collect_rows, make_exchange_df

BYTE_ORDER_MARK = chr(0xFEFF)


def make_landing_files_df(spark, *bodies):
    return make_exchange_df(spark, "landing_files", make_file_rows("csv", *bodies))


def collect_parse_results(parsed_df):
    """Return each file's error message, or its parsed records if there is no error."""
    rows = collect_rows(parsed_df, "error_message", "payloads")
    return [
        error or [json.loads(payload) for payload in payloads]
        for error, payloads in rows
    ]


def random_csv(rng, length):
    tokens = ["a", "b c", "é", ",", ",", '"', '"', '""', "\n", "\n", "\r\n"]
    return "h1,h2,h3,h4,h5\n" + "".join(rng.choices(tokens, k=length))


def parse_with_python_csv(body):
    """Parse a CSV with a five-column header using the csv module; return its records or an error message."""
    header, *records = filter(None, csv.reader(io.StringIO(body + "\nend", newline="")))
    if records.pop() != ["end"]:
        return csv_exports.UNCLOSED_QUOTE
    if any(len(record) > len(header) for record in records):
        return csv_exports.TOO_MANY_CELLS
    return [
        dict.fromkeys(header) | {h: c or None for h, c in zip(header, r)}
        for r in records
    ]


def test_csv_parsing_matches_python_csv_module(spark):
    rng = random.Random(1)
    bodies = [random_csv(rng, rng.randrange(40)) for _ in range(2000)]
    actual = collect_parse_results(
        csv_exports.with_payloads(make_landing_files_df(spark, *bodies))
    )
    assert actual == [parse_with_python_csv(body) for body in bodies]


def test_csv_parsing_handles_blank_lines_bom_and_null_values(spark):
    body = f'{BYTE_ORDER_MARK}\n \t\r\n"A",B\r\nN/A,"null"\n\n NA ,none\n""'
    assert collect_parse_results(
        csv_exports.with_payloads(make_landing_files_df(spark, body, "a,b", "", " \n"))
    ) == [
        [{"a": None, "b": None}, {"a": " NA ", "b": "none"}, {"a": None, "b": None}],
        [],
        csv_exports.NO_HEADER,
        csv_exports.NO_HEADER,
    ]


def test_large_cell_is_not_truncated(spark):
    cell = 'a""b,\n' * 300_000
    ((record,),) = collect_parse_results(
        csv_exports.with_payloads(make_landing_files_df(spark, f'text\n"{cell}"'))
    )
    assert record == {"text": cell.replace('""', '"')}


def test_last_column_is_kept_when_normalized_headers_collide(spark):
    files_df = make_landing_files_df(
        spark, 'Study Type," A/B  c",study-type\n1,2,3', 'x\n"open', '"open', ""
    )
    assert collect_rows(csv_exports.read_headers(files_df)) == [
        (1, 1, "Study Type", "study_type", False),
        (1, 2, " A/B  c", "a/b__c", True),
        (1, 3, "study-type", "study_type", True),
        (2, 1, "x", "x", True),
    ]
    cells_df = csv_exports.read_cells(files_df)
    assert collect_rows(cells_df) == [(1, 1, "a/b__c", "2"), (1, 1, "study_type", "3")]


def test_duplicate_and_empty_headers_get_generated_names(spark):
    names_by_header = {
        "x,x,x.1,x,X": ["x", "x.2", "x.1", "x.3", "x"],
        ",Unnamed: 0,,b": ["unnamed:_0.1", "unnamed:_0", "unnamed:_2", "b"],
    }
    actual = collect_rows(
        csv_exports.read_headers(make_landing_files_df(spark, *names_by_header)),
        "column_name",
        "kept",
    )
    assert [name for name, _ in actual] == [
        name for names in names_by_header.values() for name in names
    ]
    assert [is_kept for _, is_kept in actual] == [False, *[True] * 8]


@pytest.mark.parametrize("lines_per_chunk", [1, 3])
def test_chunked_read_matches_whole_file_parse(
    spark, tmp_path, configure, lines_per_chunk
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "64",
            "spark.sql.files.maxPartitionNum": "8",
        }
    )
    rng = random.Random(lines_per_chunk)
    bodies = {f"file:{tmp_path}/a+b {n}%.csv": random_csv(rng, 80) for n in range(60)}
    for path, body in bodies.items():
        prefix = rng.choice(["", BYTE_ORDER_MARK, f"{BYTE_ORDER_MARK}\n \n\n\n"])
        (tmp_path / path.rsplit("/", 1)[1]).write_bytes((prefix + body).encode())

    lines_df = spark.read.text(list(bodies), lineSep="\n")
    parts_df = csv_exports.with_payloads(read_in_parts(lines_df, lines_per_chunk))
    actual = {path: [] for path in bodies}
    for part in parts_df.orderBy("part_no").collect():
        accumulated = actual[part.file_path]
        if not isinstance(accumulated, str):
            actual[part.file_path] = part.error_message or accumulated + [
                *map(json.loads, part.payloads)
            ]
    assert actual == {
        path: parse_with_python_csv(body) for path, body in bodies.items()
    }
    assert parts_df.count() > 2 * len(bodies)


def test_api_page_parsing_preserves_element_values(spark):
    objects = [{"z": None, "a": [1, 2.5, 'é\n"'], "big": 10**30}, {}]
    mixed_values = [{"a": 1}, None, "text", "5", 5, [True], '{"a": "\\n']
    bodies = [
        json.dumps({"studies": studies}, indent=2)
        for studies in (objects, mixed_values)
    ]
    assert collect_parse_results(
        api_pages.with_payloads(make_landing_files_df(spark, *bodies))
    ) == [objects, mixed_values]


def test_api_page_with_duplicate_json_key_keeps_all_records(spark):
    bodies = '{"studies": [{"a": 1, "a": 2}, null]}', '{"studies": ["{"]}'
    assert collect_parse_results(
        api_pages.with_payloads(make_landing_files_df(spark, *bodies))
    ) == [[{"a": 2}, None], ["{"]]


def test_api_page_without_studies_array_is_valid_and_empty(spark):
    bodies = ["{}", ' {"studies": []}\n', '{"studies": null}', '{"studies": {"a": 1}}']
    assert collect_parse_results(
        api_pages.with_payloads(make_landing_files_df(spark, *bodies))
    ) == [[]] * len(bodies)


def test_api_page_must_be_single_json_object(spark):
    valid_page = '{"studies": [{"a": 1}]}'
    bodies = [
        "",
        "<html></html>",
        "null",
        "5",
        f"[{valid_page}]",
        valid_page[:-1],
        valid_page + "}",
        valid_page + " x",
    ]
    bodies += [
        f"{valid_page},{valid_page}",
        valid_page * 2,
        valid_page.replace("1", "tru"),
        valid_page.replace('"', "'"),
    ]
    parsed_df = api_pages.with_payloads(make_landing_files_df(spark, *bodies))
    assert (
        collect_rows(
            parsed_df.filter("error_message IS NULL OR size(payloads) > 0"), "body"
        )
        == []
    )
