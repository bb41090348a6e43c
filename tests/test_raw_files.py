"""Test the CSV and JSON readers against Python's built-in parsers. All test data is synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
import re
from datetime import date

import pytest

from starmart import model
from starmart.plans import jobs
from starmart.plans.orders import REJECTED_LINES, load_order_exports
from starmart.plans.recommendations import UNREADABLE_FILES, load_note_exports
from starmart.sources import note_json, order_csv
from starmart.sources.scratch import ScratchDir
from starmart.sources.warehouse import Warehouse
from tests import rows
from tests.comparing import assert_matches_sql, sort_rows, collect_sorted_rows

DATASETS = ["medium", "awkward", "empty"]


def parse_csv_records(file_id: int, content: bytes) -> list[tuple]:
    buffer = io.StringIO(content.decode("latin-1"), newline="")
    records = [record for record in csv.reader(buffer) if record]
    parsed_records = []
    for line_no, record in enumerate(records[1:], start=1):
        fields = dict(zip(records[0], record))
        if "Country" not in records[0]:
            fields["Country"] = "United States"
        row_id, *other_fields = (
            fields.get(header) or None for header in model.ORDER_HEADERS.values()
        )
        is_bigint = (
            re.fullmatch("-?[0-9]+", row_id or "") and -(2**63) <= int(row_id) < 2**63
        )
        parsed_records.append(
            (file_id, line_no, int(row_id) if is_bigint else None, *other_fields)
        )
    return parsed_records


def read_archived_records(source: str) -> list[tuple]:
    files = rows.read_rows(source, model.ORDER_FILES)
    return sort_rows(
        record for file in files for record in parse_csv_records(*file.values())
    )


def read_archived_documents(source: str) -> list[tuple[int, int, dict]]:
    parsed_documents = []
    for file in sorted(
        rows.read_rows(source, model.NOTE_FILES), key=lambda row: row["file_id"]
    ):
        try:
            documents = json.loads(file["content"])
        except ValueError:
            continue
        parsed_documents += [
            (file["file_id"], doc_no, document)
            for doc_no, document in enumerate(documents, start=1)
        ]
    return parsed_documents


def enumerate_recommendations(document: dict) -> list[tuple[int, dict | None]]:
    return list(enumerate(document.get("recommendations") or [], start=1)) or [
        (0, None)
    ]


def write_files(directory, contents: list[bytes]) -> str:
    directory.mkdir()
    for index, content in enumerate(contents):
        (directory / f"export {index:03}.txt").write_bytes(content)
    return str(directory)


def generate_random_csv(rng: random.Random, alphabet: list[str]) -> bytes:
    headers = rng.sample(
        [*model.ORDER_HEADERS.values(), "x", "row id"], rng.randint(2, 23)
    )
    buffer = io.StringIO(rng.choice(["", "\n", "\r\n"]))
    buffer.seek(0, io.SEEK_END)
    for line_no in range(30):
        num_fields = rng.choice([0, 2, 40, *[len(headers)] * 5])
        fields = [
            "".join(rng.choices(alphabet, k=rng.randrange(4)))
            for _ in range(num_fields)
        ]
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_ending = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerow(
            fields if line_no else headers
        )
    return buffer.getvalue().removesuffix(rng.choice(["", "\r\n"])).encode("latin-1")


@pytest.mark.parametrize("data", DATASETS)
def test_csv_scan_matches_python_parser(spark, sources, data):
    records_df = order_csv.load_order_csv(spark, sources[data])
    assert collect_sorted_rows(records_df) == read_archived_records(sources[data])


@pytest.mark.parametrize("route", ["archive", "folder", "split folder"])
def test_random_csv_files_match_python_parser(spark, settings, tmp_path, route):
    alphabet = ['"', '"', ",", "\\", " ", "#", "é", "\x85", "\t", "1", "-", "NA"]
    alphabet += [] if route == "split folder" else ["\n", "\r\n"]
    contents = [
        generate_random_csv(random.Random(seed), alphabet) for seed in range(25)
    ]
    if route == "archive":
        files_df = rows.create_df(
            spark, model.ORDER_FILES, *enumerate(contents, start=1)
        )
        records_df = order_csv.parse_order_files(files_df)
    else:
        settings(
            {
                "spark.sql.files.maxPartitionBytes": (
                    "900" if route == "split folder" else "1g"
                )
            }
        )
        input_dir = write_files(tmp_path / "exports", contents)
        records_df = order_csv.read_order_exports(
            spark, input_dir, ScratchDir(spark), route == "folder"
        )
        settings({"spark.sql.files.maxPartitionBytes": "1g"})
    expected_rows = [
        record
        for file in enumerate(contents, start=1)
        for record in parse_csv_records(*file)
    ]
    assert collect_sorted_rows(records_df.drop("file_path")) == expected_rows


@pytest.mark.parametrize("multi_line", [True, False])
def test_reader_preserves_quoted_carriage_returns_and_sorts_files_naturally(
    spark, tmp_path, multi_line
):
    contents = [
        b'Row ID,City,State\r\n%d,"x\r","y\r"%s' % format_args
        for format_args in ((2, b"\n"), (10, b"\r\n"))
    ]
    for name, content in zip(("day 2.csv", "day 10.csv"), contents):
        (tmp_path / name).write_bytes(content)
    archive_df = rows.create_df(spark, model.ORDER_FILES, *enumerate(contents, start=1))
    for records_df in (
        order_csv.read_order_exports(
            spark, str(tmp_path), ScratchDir(spark), multi_line
        ),
        order_csv.parse_order_files(archive_df),
    ):
        actual_rows = collect_sorted_rows(
            records_df, "file_id", "row_id", "city", "state"
        )
        assert actual_rows == [(1, 2, "x\r", "y\r"), (2, 10, "x\r", "y\r")]


def test_long_fields_are_not_truncated(spark):
    name = 'a,"b"\n' * 20_000
    files_df = rows.create_df(
        spark,
        model.ORDER_FILES,
        (1, rows.to_csv_bytes(rows.line(1, product_name=name))),
    )
    assert collect_sorted_rows(
        order_csv.parse_order_files(files_df), "product_name", "profit"
    ) == [(name, "2")]


def test_invalid_export_does_not_affect_other_files(spark):
    invalid_export = b"x," * 50_000
    valid_export = rows.to_csv_bytes(rows.line(7))
    files_df = rows.create_df(
        spark, model.ORDER_FILES, (1, invalid_export), (2, valid_export)
    )
    assert collect_sorted_rows(
        order_csv.parse_order_files(files_df), "file_id", "row_id"
    ) == [(2, 7)]


def test_wide_file_columns_are_not_dropped(spark, tmp_path):
    wide_content = b"x" * 2000 + b"," * 200 + b"Row ID\n" + b"," * 200 + b"7\n"
    archive_records_df = order_csv.parse_order_files(
        rows.create_df(spark, model.ORDER_FILES, (1, wide_content))
    )
    larger_narrow_content = b"y" * 9000
    input_dir = write_files(tmp_path / "exports", [larger_narrow_content, wide_content])
    directory_records_df = order_csv.read_order_exports(
        spark, input_dir, ScratchDir(spark)
    )
    assert (
        collect_sorted_rows(archive_records_df, "row_id")
        == collect_sorted_rows(directory_records_df, "row_id")
        == [(7,)]
    )


@pytest.mark.parametrize("data", DATASETS)
def test_initial_load_matches_single_batch_into_empty_warehouse(
    spark, sources, tmp_path, data
):
    records = enumerate(read_archived_records(sources[data]))
    batch = [(line_no, rows.JANUARY, *record[2:]) for line_no, record in records]
    feed_source = rows.write_source(tmp_path, {model.ORDER_FEED: batch})
    assert_matches_sql(
        jobs.order_csv_first_load(spark, sources[data]), "order_batch_load", feed_source
    )


def test_csv_directory_load_is_idempotent(spark, tmp_path):
    first_csv = rows.to_csv_bytes(rows.line(8), rows.line(9, sales="$1"))
    second_csv = rows.to_csv_bytes(rows.line(8, sales="3"))
    input_dir = write_files(tmp_path / "exports", [first_csv, second_csv])
    location = str(tmp_path / "star")
    report = load_order_exports(spark, input_dir, location)
    first_snapshot = Warehouse.open(spark, location)
    load_order_exports(spark, input_dir, location)

    assert (report.lines_read, report.lines_rejected) == (3, 1)
    assert {name: counts.submitted for name, counts in report.tables.items()} == {
        table.name: 2 if table is model.DIM_DATE else 1 for table in model.ORDER_TABLES
    }
    assert collect_sorted_rows(
        first_snapshot.read(model.FACT_ORDER_LINES), "source_row_id", "sales"
    ) == [(8, 3)]
    assert collect_sorted_rows(
        first_snapshot.read(REJECTED_LINES), "file_id", "line_no", "sales"
    ) == [(1, 2, "$1")]
    assert Warehouse.open(spark, location).version == first_snapshot.version


@pytest.mark.parametrize("data", DATASETS)
def test_json_scan_matches_python_parser(spark, sources, data):
    expected_rows = [
        (
            file_id,
            doc_no,
            entry_no,
            document.get("product_key"),
            document.get("product_name"),
        )
        + tuple((entry or {}).get(name) for name in model.ENTRY_FIELDS)
        for file_id, doc_no, document in read_archived_documents(sources[data])
        for entry_no, entry in enumerate_recommendations(document)
    ]
    assert (
        collect_sorted_rows(note_json.note_json_scan(spark, sources[data]))
        == expected_rows
    )


def test_json_file_must_contain_single_array_of_documents(spark, tmp_path):
    readable = [
        " [ ]\n",
        "[{}]",
        '[{"other": [1, {}], "product_name": "\\u00e9\\ud83d\\ude00"}]',
    ]
    unreadable = [
        "",
        "null",
        "{}",
        "[{}] x",
        "[],[]",
        "[{},]",
        "[{}",
        "[null]",
        "[1]",
        "[[]]",
    ]
    unreadable += [
        '[{"product_key":1}]],"x":[[1]',
        '[{"product_key":1}]],"complete":true} garbage',
    ]
    unreadable += ["[{}],[{}]]}", "[{'product_key': 1}]", '[{"other": NaN}]']
    unreadable += [
        f'[{{"product_key": {value}}}]' for value in ('"1"', "1.5", "true", 2**63)
    ]
    invalid_entries = ("{}", "[1]", '[{"source_url": 1}]')
    unreadable += [f'[{{"recommendations": {value}}}]' for value in invalid_entries]
    unreadable += ['[{"product_name": 12}]', '[{"product_name": {"a": "b"}}]']
    files_df = rows.create_df(
        spark, model.NOTE_FILES, *enumerate(readable + unreadable)
    )
    documents_df, quarantined_df = note_json.land_note_files(
        files_df, str(tmp_path / "landed")
    )
    assert collect_sorted_rows(documents_df, "file_id", "product_name") == [
        (1, None),
        (2, "é\U0001f600"),
    ]
    assert [content for _, content in collect_sorted_rows(quarantined_df)] == unreadable


@pytest.mark.parametrize("data", DATASETS)
def test_json_load_matches_single_batch_of_documents(spark, sources, tmp_path, data):
    source = sources[data]
    tables = {table: rows.read_rows(source, table) for table in model.STAR_TABLES}
    tables[model.PRODUCT_NOTES] = [
        document | {"run_date": date(2020, 2, 3)}
        for *_, document in read_archived_documents(source)
    ]
    batch_source = rows.write_source(tmp_path, tables)
    loaded_df = jobs.recommendation_json_load(spark, source)
    assert_matches_sql(loaded_df, "recommendation_batch_load", batch_source)


def test_reloading_json_directory_updates_only_the_date(spark, tmp_path):
    products = {model.DIM_PRODUCT: [(4, "P", "Café", "A", "B")]}
    location = rows.write_source(tmp_path / "star", products)
    document = {
        "product_name": "Café",
        "recommendations": [rows.entry(), rows.entry(url=" ")],
    }
    text = json.dumps([document], indent=2, ensure_ascii=False)
    input_dir = write_files(tmp_path / "notes", [text.encode(), text.encode("latin-1")])

    for run_date in (rows.JANUARY, rows.MARCH):
        report = load_note_exports(spark, input_dir, location, run_date)
        star = Warehouse.open(spark, location)
        assert (report.entries_submitted, report.entries_skipped) == (
            1,
            {"blank_url": 1},
        )
        assert collect_sorted_rows(star.read(model.DIM_RECOMMENDATIONS)) == [
            (1, 4, run_date, "Sturdy.", "description", "a.example")
        ]
        assert collect_sorted_rows(star.read(UNREADABLE_FILES), "file_id") == [(2,)]


def test_json_lines_order_is_preserved_across_file_splits(spark, settings, tmp_path):
    location = rows.write_source(
        tmp_path / "star", {model.DIM_PRODUCT: [(4, "P", "N", "A", "B")]}
    )
    documents = [
        {"product_key": 4, "recommendations": [rows.entry(f"v{n}")]} for n in range(30)
    ]
    text = "\n".join([*map(json.dumps, documents), "", '{"product_key": 4, "recomm'])
    input_dir = write_files(tmp_path / "notes", [text.encode()])
    settings({"spark.sql.files.maxPartitionBytes": "1500"})

    report = load_note_exports(spark, input_dir, location, json_lines=True)
    assert (report.entries_submitted, report.files_unreadable) == (30, 1)
    loaded_df = Warehouse.open(spark, location).read(model.DIM_RECOMMENDATIONS)
    assert collect_sorted_rows(loaded_df, "recommendation_text") == [("v29",)]
