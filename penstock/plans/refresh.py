"""Full refresh of the Bronze, Silver and Gold risk tables from the raw files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penstock.operators.guards import require_columns, require_rows
from penstock.plans.bronze import to_bronze_rows
from penstock.plans.risk import hourly_risk, site_risk
from penstock.plans.silver import write_silver
from penstock.schema import SILVER_REQUIRED_COLUMNS
from penstock.sources.csv_files import read_feed
from penstock.sources.files import is_complete, read_state_file, write_state_file
from penstock.sources.tables import overwrite, read_parquet

log = logging.getLogger(__name__)


def _write_bronze(feed: DataFrame, path: str) -> DataFrame:
    require_rows(feed, "The raw input")
    require_columns(feed, SILVER_REQUIRED_COLUMNS, "The raw input")
    return overwrite(to_bronze_rows(feed), path).rows


# Each writer takes the upstream layer, writes its own layer and reads it back.
_LAYER_WRITERS: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "bronze": _write_bronze,
    "silver": write_silver,
    "hourly_risk": lambda silver, path: overwrite(hourly_risk(silver), path).rows,
    "site_risk": lambda hourly_df, path: overwrite(site_risk(hourly_df), path).rows,
}


def refresh_layers(
    spark: SparkSession, csv_path: str, lake_path: str, run_id: str
) -> Iterator[tuple[str, DataFrame]]:
    """Build the layers in order under ``lake_path``, yielding each one's name and stored rows.

    A marker file with the run ID is written after each layer completes. Rerunning with the same
    ID skips completed layers and rebuilds everything from the first incomplete layer onward.
    """
    df, needs_rebuild = None, False
    for layer, write_layer in _LAYER_WRITERS.items():
        path = f"{lake_path}/{layer}"
        run_marker = {"run_id": run_id}
        marker_path = f"{path}/_run.json"
        needs_rebuild |= not (
            is_complete(spark, path)
            and read_state_file(spark, marker_path) == run_marker
        )
        if needs_rebuild:
            df = write_layer(read_feed(spark, csv_path) if df is None else df, path)
            write_state_file(spark, marker_path, run_marker)
        else:
            log.info("Run %s has already finished %s", run_id, layer)
            df = read_parquet(spark, path)
        yield layer, df


def _compute_layer_metrics(layer: str, df: DataFrame) -> DataFrame:
    failure_count_exprs = {
        "silver": F.count_if("possible_pump_failure_flag"),
        "hourly_risk": F.coalesce(F.sum("possible_failures"), F.lit(0)),
    }
    return df.agg(
        F.lit(layer).alias("layer"),
        F.count("*").alias("row_count"),
        F.count_distinct("site_id").alias("site_count"),
        failure_count_exprs.get(layer, F.lit(None))
        .cast("bigint")
        .alias("possible_failures"),
    )


def run_full_refresh(
    spark: SparkSession, csv_path: str, lake_path: str, run_id: str
) -> DataFrame:
    """Run or resume a full refresh and return per-layer metrics for reconciliation."""
    layers = refresh_layers(spark, csv_path, lake_path, run_id)
    return reduce(
        DataFrame.union, [_compute_layer_metrics(layer, df) for layer, df in layers]
    )
