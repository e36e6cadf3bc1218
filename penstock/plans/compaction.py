"""Compact the small files that frequent loads create in Bronze."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from penstock.plans.bronze import BronzeTable
from penstock.sources.tables import materialise

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


def _get_file_size_stats(bronze: BronzeTable) -> DataFrame:
    """Return file count, total size and maximum size per load date without opening any files."""
    reader = bronze.table.spark.read.options(
        pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    load_date = (
        F.regexp_extract("path", "/load_date=([^/]+)/[^/]+$", 1)
        .cast("date")
        .alias("load_date")
    )
    return (
        reader.load(bronze.table.path, "binaryFile")
        .groupBy(load_date)
        .agg(
            F.count("*").alias("files"),
            F.sum("length").alias("bytes"),
            F.max("length").alias("largest"),
        )
    )


def _checksum(rows: DataFrame) -> Row:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    null_mask = F.array(*(F.col(name).isNull() for name in rows.columns))
    return rows.agg(
        F.count("*"), F.sum(F.xxhash64("*", null_mask).cast("decimal(38)"))
    ).first()


def compact(bronze: BronzeTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact each closed date partition into as few files as the target size allows.

    Skips the latest partition, which is still open, and any that are already compact. New files
    replace the old ones only after their checksums match, and an interrupted run is safe to retry.
    Returns a summary of each date with file statistics before and after compaction.
    """
    table = bronze.table
    table.last_change()
    stats_before_df = materialise(_get_file_size_stats(bronze), "file-sizes")
    closed_partitions = sorted(stats_before_df.collect())[:-1]
    for day, file_count, total_bytes, _ in closed_partitions:
        target_file_count = math.ceil(total_bytes / target_bytes)
        if file_count > target_file_count:
            change_name = f"compact-{day}-{file_count}-{total_bytes}"
            partition_df = table.read([day])
            # Range-partition by seq. Sorting within a file would buffer all its rows uncompressed.
            compacted_df = partition_df.repartitionByRange(target_file_count, "seq")
            staged = table.stage(change_name, compacted_df, [table.day_folder(day)])
            if _checksum(staged.rows) != _checksum(partition_df):
                raise RuntimeError(
                    f"The compacted files of {day} do not hold the stored rows"
                )
            table.commit(change_name, staged)
            log.info("Compacted the %d files of %s", file_count, day)

    is_closed = (
        F.col("load_date")
        .isin([str(row.load_date) for row in closed_partitions])
        .alias("closed")
    )
    summary_df = bronze.summary()
    stats_after_df = (
        _get_file_size_stats(bronze)
        .drop("bytes")
        .toDF("load_date", "files_after", "largest_file_bytes")
    )
    return (
        summary_df.select("load_date", is_closed, *summary_df.columns[1:])
        .join(
            stats_before_df.drop("largest").toDF(
                "load_date", "files_before", "bytes_before"
            ),
            "load_date",
        )
        .join(stats_after_df, "load_date")
    )
