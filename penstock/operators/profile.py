"""Column-level profiling for any DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penstock.functions.parsing import quoted


def _column_totals(df: DataFrame) -> DataFrame:
    """Return each column's metadata, row count and null count, even if the input is empty."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("column_no"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(quoted(name)).isNull()).alias("null_count"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def null_profile(df: DataFrame) -> DataFrame:
    """Return the null count and total row count for each column."""
    return _column_totals(df).select("column_name", "null_count", "row_count")


def table_profile(df: DataFrame) -> DataFrame:
    """Return the data type, null count and exact distinct count for each column."""
    # One struct field per data type instead of one per column keeps the shuffled rows narrow.
    data_types = list(dict.fromkeys(data_type for _, data_type in df.dtypes))
    value_structs = [
        F.struct(
            F.when(F.col(quoted(name)).isNotNull(), ordinal).alias("column_no"),
            *(
                (F.col(quoted(name)) if slot_type == data_type else F.lit(None)).alias(
                    f"value_{i}"
                )
                for i, slot_type in enumerate(data_types)
            ),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    unpivoted = df.select(F.inline(F.array(*value_structs))).where(
        F.col("column_no").isNotNull()
    )
    counts = (
        unpivoted.distinct()
        .groupBy("column_no")
        .agg(F.count("*").alias("distinct_count"))
    )
    totals = _column_totals(df)
    return totals.join(counts, "column_no", "left").select(
        *totals.columns, F.coalesce("distinct_count", F.lit(0)).alias("distinct_count")
    )
