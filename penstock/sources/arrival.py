"""Assign sequence numbers to rows with no ordering column, by file path and row position."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from penstock.operators.layout import with_join_hint
from penstock.sources.files import scratch_path
from penstock.sources.tables import overwrite

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


def with_place(scan_df: DataFrame) -> DataFrame:
    """Add each row's file split and row index, which are only available on the file scan."""
    split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "_split"
    )
    row_index = (F.monotonically_increasing_id() % _ROWS_PER_TASK).alias("_line")
    return scan_df.select("*", split, row_index)


def assign_sequence_numbers(
    df: DataFrame, seq_col: str, first_seq: int = 0
) -> DataFrame:
    """Replace the ``with_place`` columns with a unique, non-consecutive ID from ``first_seq`` up.

    The order is deterministic, but the values depend on how Spark packs files into partitions.
    Write the rows to storage before using them in another run.
    """
    # The global window processes one row per file split, not one per reading.
    rank = F.row_number().over(Window.orderBy("_split")).cast("bigint")
    offsets_df = (
        df.select("_split")
        .distinct()
        .withColumn("_offset", (rank - 1) * _ROWS_PER_TASK)
    )
    split_offsets = overwrite(offsets_df, scratch_path(df.sparkSession, "splits"))
    return (
        df.join(with_join_hint(split_offsets.rows, split_offsets.row_count), "_split")
        .withColumn(seq_col, first_seq + F.col("_offset") + F.col("_line"))
        .drop("_split", "_offset", "_line")
    )


def with_arrival_order(df: DataFrame, seq_col: str = "seq") -> DataFrame:
    """Add a sequence column in file order, unless the DataFrame already has one."""
    if seq_col in df.columns:
        return df
    try:
        indexed_df = with_place(df)
    except AnalysisException as error:
        raise ValueError(
            f"Rows that are not read from files need a {seq_col} column"
        ) from error
    return assign_sequence_numbers(indexed_df, seq_col)
