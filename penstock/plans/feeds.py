"""Union and export the reading feeds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penstock.functions.parsing import empty_to_null, finite_or_null
from penstock.schema import MEASURES, READING_FIELDS, READING_KEY
from penstock.sources.csv_files import read_csv, write_csv


def cast_logger_readings(logger_df: DataFrame) -> DataFrame:
    """Set ``source_system`` on backup-logger readings and replace NaN and infinities with null."""
    numeric_cols = {
        name: finite_or_null(F.col(name))
        for name, data_type in logger_df.dtypes
        if data_type == "double"
    }
    return logger_df.withColumns({**numeric_cols, "source_system": F.lit("logger")})


def union_feeds_by_name(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union all feeds by column name, tagging rows with ``feed``. Missing columns are null."""
    tagged_dfs = [
        df.select(F.lit(name).alias("feed"), "*") for name, df in feeds.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def export_csv(readings_df: DataFrame, path: str, decimals: int = 2) -> DataFrame:
    """Overwrite ``path`` with typed readings as CSV, sorted by site and time, and read them back.

    Measures are rounded half to even. ``seq`` is not exported; it is the last sort key, which
    lets a large group of rows with the same site and timestamp be split across files.
    """
    formatted_cols = {
        **{measure: F.bround(measure, decimals) for measure in MEASURES},
        **{
            name: empty_to_null(name)
            for name in ("site_id", "pump_status", "source_system")
        },
    }
    export_df = (
        readings_df.orderBy(*READING_KEY, "seq")
        .withColumns(formatted_cols)
        .select(*READING_FIELDS)
    )
    write_csv(export_df, path)
    return read_csv(readings_df.sparkSession, path, schema=export_df.schema)
