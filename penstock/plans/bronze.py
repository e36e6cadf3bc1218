"""Bronze layer: unfiltered readings with audit columns for ingestion time and source."""

from __future__ import annotations

import hashlib
import logging
import re
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from penstock.functions.parsing import empty_to_null, quoted
from penstock.operators.timeline import Timeline
from penstock.schema import AUDIT_COLUMNS, READING_FIELDS
from penstock.session import configure
from penstock.sources.csv_files import read_feed
from penstock.sources.files import exists, get_no_checksum_options
from penstock.sources.restartable import DailyTable
from penstock.sources.tables import overwrite, read_parquet, verify_row_count
from penstock.sources.uploads import (
    ACCEPTED_STATUSES,
    read_accepted_records,
    validate_files,
)

log = logging.getLogger(__name__)

RAW_SCHEMA = ", ".join(["seq bigint", *(f"{name} string" for name in READING_FIELDS)])
MESSAGE_SCHEMA = f"{RAW_SCHEMA}, received_at timestamp"
LOAD_SCHEMA = f"{MESSAGE_SCHEMA}, ingested_at timestamp, source_file string"

# Site IDs that are safe directory names on any file system, including case-insensitive ones.
_PLAIN_SITE_ID = r"[A-Z0-9][A-Z0-9_-]{0,99}"


def select_raw_fields(raw_df: DataFrame) -> DataFrame:
    """Convert empty strings in the reading fields to null, leaving other values unchanged."""
    string_cols = [name for name in READING_FIELDS if (name, "string") in raw_df.dtypes]
    return raw_df.withColumns({name: empty_to_null(name) for name in string_cols})


def with_audit_columns(df: DataFrame, source: Column | None = None) -> DataFrame:
    """Add the ingestion time and each row's source, which defaults to its input file path."""
    source_file = F.col("_metadata.file_path") if source is None else source
    return df.withColumns(
        {"ingested_at": F.current_timestamp(), "source_file": source_file}
    )


def save_bronze(
    df: DataFrame,
    table: str,
    location: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Overwrite a catalog table, read it back by name, and verify the row count."""
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("rows")).write
    writer.saveAsTable(
        table, table_format, "overwrite", **({"path": location} if location else {})
    )
    saved_df = df.sparkSession.table(table)
    rows_read = observation.get["rows"]
    verify_row_count(saved_df, rows_read, f"Bronze table {table}")
    log.info("Read %d rows and stored %d in %s", rows_read, rows_read, table)
    log.info("Schema of %s: %s", table, saved_df.schema.simpleString())
    return saved_df


def ingest_csv(
    spark: SparkSession,
    csv_path: str,
    table: str,
    location: str | None = None,
    *,
    table_format: str = "parquet",
    infer_types: bool = False,
) -> DataFrame:
    """Ingest sensor CSV files as the Bronze table. Fields are strings unless types are inferred."""
    feed_df = read_feed(spark, csv_path, infer_types=infer_types)
    return save_bronze(to_bronze_rows(feed_df), table, location, table_format)


def to_bronze_rows(feed_df: DataFrame) -> DataFrame:
    """Convert ``read_feed`` output to the Bronze schema, with the audit columns last."""
    bronze_df = select_raw_fields(with_audit_columns(feed_df, F.col("source_file")))
    return bronze_df.select(
        *map(quoted, feed_df.drop(*AUDIT_COLUMNS).columns), *AUDIT_COLUMNS
    )


def ingest_uploaded_files(
    files_df: DataFrame, table: str, rejects_path: str, location: str | None = None
) -> DataFrame:
    """Ingest records from accepted uploads, and save a list of rejected files with reasons."""
    rejects = overwrite(
        validate_files(files_df).where(~F.col("verdict").isin(*ACCEPTED_STATUSES)),
        rejects_path,
    )
    if rejects.row_count:
        log.warning(
            "%d files were rejected; they are listed with their missing columns at %s",
            rejects.row_count,
            rejects_path,
        )
    return save_bronze(read_accepted_records(files_df), table, location)


def write_partitioned_by_site(bronze_df: DataFrame, path: str) -> None:
    """Write Bronze partitioned by site.

    An ID that is not a safe directory name is partitioned by its hash, and the original ID is
    kept in the data files. A regular site gets one file, and a hot site gets one file per slice.
    """
    site_id = F.col("exact_site_id")
    partition_value = F.when(
        site_id.rlike(rf"\A{_PLAIN_SITE_ID}\z"), site_id
    ).otherwise(F.concat(F.lit("~"), F.coalesce(F.sha2(site_id, 256), F.lit("none"))))
    renamed_df = bronze_df.withColumnRenamed("site_id", "exact_site_id")
    keyed_df = renamed_df.withColumn(
        "site_id", F.coalesce(site_id.cast("string"), F.lit(""))
    )
    partitioned_df = (
        Timeline.of(keyed_df, order="seq")
        .gathered()
        .withColumn("site_id", partition_value)
    )
    # Skip checksum files: with this many small partitions, file creation dominates write time.
    writer = partitioned_df.write.options(
        **get_no_checksum_options(bronze_df.sparkSession, path)
    )
    writer.mode("overwrite").partitionBy("site_id").parquet(path)


def read_site_partition(spark: SparkSession, path: str, site_id: str) -> DataFrame:
    """Read one site from ``write_partitioned_by_site`` output without listing other partitions."""
    is_path_safe = re.fullmatch(_PLAIN_SITE_ID, site_id)
    partition_value = (
        site_id if is_path_safe else "~" + hashlib.sha256(site_id.encode()).hexdigest()
    )
    partition_path = f"{path}/site_id={partition_value}"
    if exists(spark, partition_path):
        reader = configure(spark).read.option(
            "parquet.page.verify-checksum.enabled", True
        )
        site_df = reader.parquet(partition_path)
    else:
        site_df = read_parquet(spark, path).drop("site_id").limit(0)
    return site_df.withColumnRenamed("exact_site_id", "site_id")


class BronzeTable:
    """A Bronze table with one load per day, partitioned by UTC date of receipt."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = DailyTable(spark, path, LOAD_SCHEMA, "load_date")

    def append(self, day: date, load_df: DataFrame) -> bool:
        """Append a day's rows, which must have audit columns. Return False if already loaded.

        A load that was written but not recorded is overwritten on retry, so an interruption at any
        point neither loses nor duplicates rows.
        """
        if self.table.has_finished(f"load-{day}"):
            log.info("The load of %s has landed before and is skipped", day)
            return False
        self.table.write_day(day, self._shaped(load_df))
        self.table.record(f"load-{day}", [self.table.day_folder(day)])
        log.info("Landed the load of %s", day)
        return True

    def backfill(self, loads_df: DataFrame) -> None:
        """Overwrite the table with multiple daily loads in a single write."""
        partitioned_df = self.table.placed(
            self._shaped(loads_df), F.to_date("received_at")
        )
        self.table.rebuild("backfill", partitioned_df)
        for partition_dir in self.table.folders_changed_by("backfill"):
            self.table.record(
                f"load-{partition_dir.partition('=')[2]}", [partition_dir]
            )

    def summary(self) -> DataFrame:
        """Return the row count, ``seq`` range and distinct site count for each load date."""
        return (
            self.table.read()
            .groupBy("load_date")
            .agg(
                F.count("*").alias("row_count"),
                F.min("seq").alias("first_seq"),
                F.max("seq").alias("last_seq"),
                F.count_distinct("site_id").alias("site_count"),
            )
        )

    @staticmethod
    def _shaped(load_df: DataFrame) -> DataFrame:
        return select_raw_fields(load_df).select(
            "seq", *READING_FIELDS, "received_at", *AUDIT_COLUMNS
        )
