"""Partitioning, join hints and optimiser barriers that tune query plans but not their results."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penstock.functions.parsing import quoted

# Broadcasting a million narrow rows takes on the order of a hundred megabytes.
MAX_BROADCAST_ROWS = 1_000_000

# A task can run this many readings through successive sorts in about half a gigabyte of memory.
TASK_ROWS_SETTING = "spark.penstock.rowsPerTask"
DEFAULT_TASK_ROWS = 300_000


def evaluate_once(rows: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so that downstream filters do not recompute expensive columns.

    Spark pushes a filter below the projection that defines its columns, and then evaluates
    their expressions twice: for the filter and for the output. It cannot push a filter
    through a generator, so the columns are wrapped in one that yields a single row.
    """
    other_cols = [quoted(name) for name in rows.columns if name not in columns]
    inlined = rows.select(*other_cols, F.inline(F.array(F.struct(*columns))))
    return inlined.select(*map(quoted, rows.columns))


def spread(documents: DataFrame, id_col: str) -> DataFrame:
    """Repartition documents by a unique id if their scan would leave most cores idle.

    A small file of compressed documents can take minutes to parse, and Parquet cannot be split
    within a row group. A table large enough to fill scan partitions for a quarter of the cores is
    returned without a shuffle, regardless of its file count.
    """
    if documents.isStreaming:
        return documents
    spark = documents.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size = documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    full_partitions = (
        size // spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        documents.repartition(cores, id_col)
        if 4 * full_partitions < cores
        else documents
    )


def with_join_hint(rows: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if ``row_count`` is small, else a merge join. Assumes narrow rows."""
    return F.broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows.hint("merge")


def distinct_keys_for_join(rows: DataFrame, *key: str) -> DataFrame:
    """Return the distinct join keys, with a join hint based on their count."""
    distinct_keys = rows.select(*key).distinct()
    return with_join_hint(distinct_keys, distinct_keys.count())


def compute_partition_count(spark: SparkSession, row_count: int) -> int | None:
    """Return a partition count that bounds the rows per task, as a multiple of the core count.

    Return None if one partition per core is enough.
    """
    cores = spark.sparkContext.defaultParallelism
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    tasks_per_core = math.ceil(row_count / (rows_per_task * cores))
    return tasks_per_core * cores if tasks_per_core > 1 else None


def repartition_by_row_count(rows: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Repartition by key, scaling the partition count with ``row_count`` to bound task size.

    Spark sizes tasks by compressed bytes, but sorting readings takes many times that much memory.
    Spark skips the shuffle if the input already has exactly this partitioning.
    """
    num_partitions = compute_partition_count(rows.sparkSession, row_count)
    return rows.repartition(num_partitions, *key) if num_partitions else rows
