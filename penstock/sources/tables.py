"""Utilities for reading and writing whole tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from penstock.session import configure
from penstock.sources.files import scratch_path

log = logging.getLogger(__name__)


class Stored(NamedTuple):
    """The result of a write: the table read back, plus the observed row count and metrics."""

    rows: DataFrame
    row_count: int
    metrics: dict


@contextmanager
def existing_input(path: str) -> Iterator[None]:
    """Convert Spark's ``PATH_NOT_FOUND`` error to ``FileNotFoundError``."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"No input at {path}") from error
        raise


def read_dataset(spark: SparkSession, path: str, table_format: str) -> DataFrame:
    """Read a file or directory in the given format. The path must exist."""
    with existing_input(path):
        return configure(spark).read.load(path, table_format)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory. The path must exist."""
    return read_dataset(spark, path, "parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory of raw tables."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def create_literal_table(
    spark: SparkSession, schema: str, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def overwrite(
    rows: DataFrame,
    path: str,
    metrics: dict[str, Column] | None = None,
    *,
    partition_by: list[str] | None = None,
    table_format: str = "parquet",
) -> Stored:
    """Overwrite a table's data and schema, collecting row count and metrics in the same pass."""
    observation = Observation()
    metric_exprs = [
        aggregate.alias(name) for name, aggregate in (metrics or {}).items()
    ]
    observed_df = rows.observe(
        observation, F.count("*").alias("_row_count"), *metric_exprs
    )
    writer = observed_df.write.options(
        overwriteSchema=True, partitionOverwriteMode="static"
    )
    writer.save(path, table_format, "overwrite", partition_by)
    metric_values = dict(observation.get)
    row_count = metric_values.pop("_row_count")
    log.info("Stored %d rows and %d columns at %s", row_count, len(rows.columns), path)
    # An explicit Parquet schema avoids an inference job. Formats with a transaction log reject one.
    schema = rows.schema if table_format == "parquet" else None
    return Stored(
        rows.sparkSession.read.load(path, table_format, schema),
        row_count,
        metric_values,
    )


def materialise(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialise a DataFrame in the shared scratch directory so it survives executor loss."""
    path = f"{scratch_path(rows.sparkSession, prefix)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def verify_row_count(stored_df: DataFrame, expected_count: int, dataset: str) -> None:
    """Raise ``RuntimeError`` if the stored row count differs from the number of rows written."""
    actual_count = stored_df.count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"{dataset} holds {actual_count} rows, but {expected_count} were written"
        )
