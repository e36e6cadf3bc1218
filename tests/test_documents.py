"""Tests comparing CSV upload and HTML table parsing with Python's standard library parsers."""

import csv
import re
from datetime import datetime
from html.parser import HTMLParser

import pytest

from penstock.analytics.feeds import reconcile_uploads
from penstock.plans.bronze import ingest_uploaded_files
from penstock.plans.silver import clean_readings
from penstock.queries import documents, feeds
from penstock.schema import NULL_TOKENS, READING_FIELDS
from penstock.sources.html_tables import extract_table_rows
from penstock.sources.tables import load_table, create_literal_table
from tests.compare import assert_rows, collect_rows, fetch_sql_rows
from tests.samples import make_message, messages
from tests.test_parsing import as_number


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def as_integer(text):
    is_integer = re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_integer else None


def as_time(text):
    try:
        return datetime.fromisoformat(text.strip(" ")) if len(text) >= 19 else None
    except ValueError:
        return None


def parse_uploads(data_dir):
    for file_id, name, text in fetch_sql_rows(
        "SELECT * EXCLUDE (received_at) FROM scada_files", data_dir
    ):
        lines = re.split("\r?\n", (text or "").removeprefix("\N{BYTE ORDER MARK}"))
        rows = [
            next(csv.reader([line])) if '"' in line else line.split(",")
            for line in lines
            if line
        ]
        header, *records = rows or [[]]
        missing = sorted(set(READING_FIELDS[:6]) - set(header))
        status = {(): "ok", ("pressure_bar",): "gate_only"}.get(
            tuple(missing), "missing_columns"
        )
        yield file_id, name, header, records, missing, status if records else "empty"


def test_file_checks(spark, folder):
    assert_rows(
        documents.csv_file_checks(spark, folder),
        [
            (file_id, len(header), len(records), missing, status)
            for file_id, _, header, records, missing, status in parse_uploads(folder)
        ],
    )


def test_fields_are_mapped_by_header_name(spark, folder):
    def get_field(header, record, name):
        text = (
            dict(enumerate(record)).get(header.index(name)) if name in header else None
        )
        return None if text in NULL_TOKENS else text

    assert_rows(
        documents.csv_files_ingest(spark, folder),
        [
            (
                file_id,
                record_no,
                *(get_field(header, record, name) for name in READING_FIELDS),
                file_name,
            )
            for file_id, file_name, header, records, _, status in parse_uploads(folder)
            if status in ("ok", "gate_only")
            for record_no, record in enumerate(records, start=1)
        ],
    )


def test_rejected_files_are_listed(spark, awkward_dir, tmp_path):
    files_df = load_table(spark, awkward_dir, "scada_files")
    ingest_uploaded_files(
        files_df, "test_uploads", f"{tmp_path}/rejected", f"{tmp_path}/table"
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected")
    missing_by_file = dict(collect_rows(rejected_df, "file_id", "missing_columns"))
    assert set(missing_by_file) == {0, 1, 2, 3, 6, 7} and missing_by_file[6] == sorted(
        READING_FIELDS[:6]
    )


def test_uploads_are_reconciled_with_silver(spark):
    silver_df = clean_readings(
        messages(spark, make_message(1, 0, 1.5), make_message(2, 15, 1.5))
    )
    records = [
        (0, "15e-1", " on"),
        (0, 1.5, "ON"),
        (15, 1.6, "ON"),
        (30, 1.5, "ON"),
        (0, -1, "ON"),
    ]
    uploads_df = messages(
        spark, *(make_message(7, *record) for record in records), make_message(8, "bad")
    )
    counts = reconcile_uploads(
        uploads_df.withColumnRenamed("seq", "file_id"), silver_df
    )
    assert_rows(counts, [(7, 1, 1, 2, 1), (8, 1, 0, 0, 0)])


def test_reconciliation_accounts_for_every_loaded_record(spark, folder):
    counts = collect_rows(feeds.upload_reconciliation(spark, folder))
    assert {file_id: sum(outcome_counts) for file_id, *outcome_counts in counts} == {
        file_id: len(records)
        for file_id, _, _, records, _, status in parse_uploads(folder)
        if status in ("ok", "gate_only")
    }


def test_type_inference(spark, folder):
    parsers = {
        "integer": as_integer,
        "double": as_number,
        "timestamp": as_time,
        "boolean": lambda text: text.lower() in ("true", "false") or None,
    }

    def profile_column(records, index):
        values = [
            record[index] for record in records if record[index:] and record[index]
        ]
        matching_types = [
            dtype
            for dtype, parser in parsers.items()
            if None not in map(parser, values)
        ]
        return len(values), matching_types[0] if values and matching_types else "string"

    assert_rows(
        documents.csv_type_inference(spark, folder),
        [
            (file_id, index + 1, name, *profile_column(records, index))
            for file_id, _, header, records, _, _ in parse_uploads(folder)
            for index, name in enumerate(header)
        ],
    )


class RowCollector(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.rows, self.in_cell = [], False
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self.rows.append([])
        elif tag == "td":
            self.rows[-1].append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        self.in_cell &= tag != "td"

    def handle_data(self, data):
        if self.in_cell:
            self.rows[-1][-1] += data.strip()


def parse_html_rows(data_dir):
    for page_id, html in fetch_sql_rows(
        "SELECT page_id, html FROM grid_pages", data_dir
    ):
        # Escape a bare "<" so HTMLParser does not split the surrounding text into chunks.
        rows = RowCollector(html and re.sub("<(?=[ >])", "&lt;", html)).rows
        yield from (
            (page_id, row_no, cells) for row_no, cells in enumerate(rows) if row_no
        )


def test_table_rows(spark, folder):
    assert_rows(documents.html_table_rows(spark, folder), parse_html_rows(folder))


def test_typed_records(spark, folder):
    records = [
        (page_id, row_no, as_integer(cells[0]), as_integer(cells[2]), cells[1])
        for page_id, row_no, cells in parse_html_rows(folder)
        if len(cells) == 3
    ]
    assert_rows(
        documents.html_typed_records(spark, folder),
        [r for r in records if None not in r],
    )


def test_extraction_handles_large_and_malformed_html(spark):
    # Synthetic pages with deliberately malformed markup.
    malformed = [
        fragment * 50_000
        for fragment in ("<a ", "<!--", "<a b='", "<td>", "<script>", "</")
    ]
    long_cell = f"<tr></tr><tr><td {'a=b ' * 50_000}>{'x' * 500_000}</td></tr>"
    pages_df = create_literal_table(
        spark, "page_id bigint, html string", list(enumerate([long_cell, *malformed]))
    )
    assert_rows(extract_table_rows(pages_df), [(0, 1, ["x" * 500_000])])
