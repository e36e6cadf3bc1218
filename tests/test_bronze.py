"""Tests for Bronze ingestion and CSV export. Edge-case strings are synthetic."""

import csv
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from penstock.plans import bronze, compaction, feeds
from penstock.plans.silver import parse_readings
from penstock.queries.inputs import load_feed
from penstock.schema import READING_FIELDS
from penstock.sources.csv_files import CSV_OPTIONS, read_csv, read_feed, write_csv
from penstock.sources.tables import create_literal_table
from tests.compare import assert_rows, collect_rows
from tests.samples import DAY_MINUTES, make_message, messages

HEADER = ",".join(READING_FIELDS)
EDGE_CASE_TEXTS = [
    " a ",
    "\t",
    "a,b",
    '"',
    '""',
    'a"b\\"',
    "\\",
    "#x",
    "é🌊",
    "a\nb",
    "a\r\nb",
    "\r",
]


def ingest(spark, tmp_path, **options):
    return bronze.ingest_csv(
        spark, f"{tmp_path}/csv", "landed", f"{tmp_path}/table", **options
    )


def write_files(tmp_path, **contents):
    (tmp_path / "csv").mkdir()
    for name, text in contents.items():
        (tmp_path / "csv" / f"{name}.csv").write_bytes(text.encode())


def test_ingest_preserves_raw_text_and_overwrites_on_rerun(spark, tmp_path):
    rows = [
        (seq, *[text] * 7)
        for seq, text in enumerate([*EDGE_CASE_TEXTS, "NA", None, ""])
    ]
    write_csv(create_literal_table(spark, bronze.RAW_SCHEMA, rows), f"{tmp_path}/csv")
    ingest(spark, tmp_path)
    bronze_df = ingest(spark, tmp_path)
    expected = [(seq, *(text or None for text in values)) for seq, *values in rows]
    assert_rows(bronze_df.select("seq", *READING_FIELDS), expected)
    assert bronze_df.select("ingested_at").dropna().distinct().count() == 1
    assert all(
        f"{tmp_path}/csv/" in path for (path,) in collect_rows(bronze_df, "source_file")
    )


def test_files_without_seq_are_ordered_by_name_and_line(spark, tmp_path):
    lines = "".join(f"b{line:03}\r\n" for line in range(300))
    write_files(
        tmp_path, b=f"site_id\r\n{lines}", a="site_id\na0\na1\n", c="site_id\nc0"
    )
    ingested_rows = sorted(collect_rows(ingest(spark, tmp_path), "seq", "site_id"))
    sites = [site for _, site in ingested_rows]
    assert sites == sorted(sites) and len(dict(ingested_rows)) == 303


def test_types_can_be_inferred(spark, tmp_path):
    write_files(
        tmp_path, a=f"{HEADER}\nPS1,2026-01-01 00:15:00,1.5,30.25,2.5,AUTO,north\n"
    )
    types = dict(ingest(spark, tmp_path, infer_types=True).dtypes)
    assert [types[name] for name in READING_FIELDS[:3]] == [
        "string",
        "timestamp",
        "double",
    ]


def test_files_with_different_headers_load_by_column_name(spark, tmp_path):
    contents = {
        "a": "seq,site_id,level_m\n1,A,1.5\n",
        "b [1] {%20}": "seq,level_m,site_id\n2,2,7\n",
        "c": '\nsite_id,seq\n"C\nD",3\n',
        "d": "",
    }
    write_files(tmp_path, **contents)
    bronze_df = ingest(spark, tmp_path).select("seq", "site_id", "level_m")
    assert_rows(bronze_df, [(1, "A", "1.5"), (2, "7", "2"), (3, "C\nD", None)])
    typed_df = ingest(spark, tmp_path, infer_types=True).select(
        "seq", "site_id", "level_m"
    )
    assert_rows(typed_df, [(1, "A", 1.5), (2, "7", 2.0), (3, "C\nD", None)])


def test_large_file_is_split_despite_quoted_newlines(spark, tmp_path, small_splits):
    lines = "".join(f'{line:04},"a,""b""",5" pipe\r\n' for line in range(400))
    write_files(
        tmp_path, a=f"site_id,x,y\r\n{lines}", b=f'site_id,x,y\r\n{lines}9",,"c\nd"'
    )
    feed_pdf = (
        read_feed(spark, f"{tmp_path}/csv")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    single_line, multiline = (
        group for _, group in feed_pdf.sort_values("seq").groupby("source_file")
    )
    assert single_line.task.nunique() > 5 and multiline.task.nunique() > 5
    assert list(single_line.site_id) == [f"{line:04}" for line in range(400)]
    assert set(zip(single_line.x, single_line.y)) == {('a,"b"', '5" pipe')}
    assert (
        single_line.seq.max() < multiline.seq.min() and multiline.y.iloc[-1] == "c\nd"
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_split_read_matches_whole_file_read(spark, tmp_path, small_splits, ending):
    rng = random.Random(0)
    long_field = '"' + "line,\n" * 900 + '"'
    fields = [
        '"' + text.replace('"', '""') + '"'
        for text in [*EDGE_CASE_TEXTS, "\n\n", ',\n",\n,']
    ]
    fields += ["", "plain", '5" pipe', '"mal"formed', '"a"b"c', '"padded" ']
    records = [f"{n},{rng.choice(fields)},{rng.choice(fields)}" for n in range(900)]
    records[400:400] = f"-1,{long_field},", ""
    text = ending.join(["\ufeffn,x,y", *records, '-2,"open'])
    write_files(tmp_path, **{"a": text, "b [1] {%20}": text})
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, inferSchema=True)
    expected = reader.csv(f"{tmp_path}/csv/a.csv").collect()
    feed_df = read_feed(spark, f"{tmp_path}/csv", infer_types=True)
    actual = feed_df.withColumn("task", F.spark_partition_id()).collect()
    actual.sort(key=lambda row: row.seq)
    assert len(expected) == 902 and [row[:3] for row in actual] == expected * 2
    assert [row.source_file.endswith("/csv/a.csv") for row in actual] == [
        True
    ] * 902 + [False] * 902
    assert feed_df.columns == ["n", "x", "y", "source_file", "seq"]
    assert len({row.task for row in actual[:902]}) > 5


def test_split_read_accepts_explicit_schema(spark, tmp_path, small_splits):
    write_files(
        tmp_path, **{"a [1]": "n,x\n" + "".join(f'{n},"a\nb"\n' for n in range(300))}
    )
    df = read_csv(
        spark,
        f"{tmp_path}/csv",
        schema=create_literal_table(spark, "n long, x string").schema,
    )
    assert_rows(df, [(n, "a\nb") for n in range(300)])


def test_compaction_preserves_rows_and_skips_compacted_partitions(
    spark, tmp_path, monkeypatch
):
    raw_df = messages(
        spark, *(make_message(seq, seq * 180) for seq in range(24))
    ).repartition(4)
    bronze_table = bronze.BronzeTable(spark, str(tmp_path))
    bronze_table.backfill(bronze.with_audit_columns(raw_df, F.lit("delivery")))
    rows = collect_rows(bronze_table.table.read())
    files = set(bronze_table.table.read().inputFiles())
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="do not hold"
    ):
        patch.setattr(compaction, "_checksum", id)
        compaction.compact(bronze_table)
    assert set(bronze_table.table.read().inputFiles()) == files

    *closed, latest = sorted(compaction.compact(bronze_table).collect())
    assert [(day.closed, day.row_count, day.files_after) for day in closed] == [
        (True, 8, 1)
    ] * 2
    assert not latest.closed and latest.files_after == latest.files_before > 1
    files = set(bronze_table.table.read().inputFiles())
    compaction.compact(bronze_table)
    assert (
        set(bronze_table.table.read().inputFiles()) == files
        and collect_rows(bronze_table.table.read()) == rows
    )


def test_each_site_is_readable_from_its_own_partition(spark, tmp_path):
    sites = [
        "PS1",
        "ps1",
        "PS1 ",
        "007",
        "a/b=%",
        "Ŵ",
        "x" * 400,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    rows = [make_message(seq, 0, site=site) for seq, site in enumerate([*sites, None])]
    bronze.write_partitioned_by_site(messages(spark, *rows), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == len(rows)
    for seq, site in enumerate(sites):
        site_df = bronze.read_site_partition(spark, str(tmp_path), site)
        assert collect_rows(site_df, "seq", "site_id") == [(seq, site)]
        assert len(site_df.inputFiles()) == 1
    assert bronze.read_site_partition(spark, str(tmp_path), "unknown").isEmpty()


def test_daily_loads_are_appended_exactly_once(spark, tmp_path, monkeypatch):
    def make_batch(*rows):
        return bronze.with_audit_columns(messages(spark, *rows), F.lit("delivery"))

    def interrupt(*_):
        raise KeyboardInterrupt

    first_date = date(2026, 1, 1)
    second_date = date(2026, 1, 2)
    second_batch = make_batch(
        make_message(3, DAY_MINUTES), make_message(4, DAY_MINUTES, site="")
    )
    interrupted = bronze.BronzeTable(spark, str(tmp_path))
    assert interrupted.append(
        first_date, make_batch(make_message(1, 0), make_message(2, 0, site="B"))
    )
    first_files = set(interrupted.table.read().inputFiles())
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(type(interrupted.table), "record", interrupt)
        interrupted.append(second_date, second_batch)

    restarted = bronze.BronzeTable(spark, str(tmp_path))
    assert restarted.append(second_date, second_batch)
    assert not restarted.append(second_date, second_batch)
    assert_rows(
        restarted.summary(), [(first_date, 2, 1, 2, 2), (second_date, 2, 3, 4, 1)]
    )
    assert first_files < set(restarted.table.read().inputFiles())


def test_export_is_globally_sorted_in_filename_order(spark, small_dir, tmp_path):
    readings = parse_readings(load_feed(spark, small_dir))
    feeds.export_csv(readings.limit(5), str(tmp_path))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        feeds.export_csv(readings, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    files, keys = sorted(tmp_path.glob("*.csv")), []
    for file in files:
        header, *records = csv.reader(file.read_text().splitlines())
        assert header == list(READING_FIELDS)
        keys += [record[:2] for record in records]
    assert len(files) > 1 and len(keys) == readings.count() and keys == sorted(keys)


def test_writes_one_file_per_site_partition(spark, tmp_path):
    raw_df = messages(spark, *(make_message(n, n, site=f"S{n % 3}") for n in range(30)))
    bronze.write_partitioned_by_site(raw_df, str(tmp_path))
    assert [
        len(list(partition_dir.iterdir()))
        for partition_dir in tmp_path.glob("site_id=*")
    ] == [1, 1, 1]
    site_df = bronze.read_site_partition(spark, str(tmp_path), "S1")
    assert sorted(collect_rows(site_df, "seq")) == [(n,) for n in range(1, 30, 3)]
