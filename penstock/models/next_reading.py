"""Predict whether a site's next reading will be flagged as a possible pump failure."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penstock.functions.times import DAY, timestamp_literal
from penstock.models.forest import Forecaster, report_roc_area
from penstock.operators.temporal import with_trailing_aggregates
from penstock.operators.timeline import Timeline, total
from penstock.schema import READING_KEY
from penstock.sources.tables import materialise

_FOREST_PARAMS = {"numTrees": 20, "maxDepth": 5, "minInstancesPerNode": 50}


def feature_columns() -> dict[str, Column]:
    """Return the model's features. All come from one Silver row, so streaming needs no state."""
    return {
        "level_m": F.col("level_m"),
        "flow_lps": F.col("flow_lps"),
        "pressure_bar": F.col("pressure_bar"),
        "last_step_m": F.coalesce("level_change_m", F.lit(0.0)),
        "last_gap_minutes": F.coalesce("minutes_since_previous", F.lit(0.0)),
        "pump_on": F.col("pump_status") == "ON",
    }


def _with_label(silver: Timeline) -> Timeline:
    with_next_reading = silver.link(
        following=["timestamp", "possible_pump_failure_flag"]
    )
    return with_next_reading.with_columns(
        label=F.col("next_possible_pump_failure_flag")
    )


def build_feature_table(silver: Timeline) -> DataFrame:
    """Return each reading with trailing 24-hour aggregates, labelled by the site's next reading."""
    reading_cols = ("level_m", "level_change_m", "flow_lps", "pressure_bar", "pump_on")
    labelled = (
        _with_label(silver)
        .with_columns(pump_on=F.col("pump_status") == "ON")
        .select(*reading_cols, "rapid_rise_flag", "next_timestamp", "label")
    )
    aggregates = {
        "readings": total(F.lit(1)),
        "flow": total(F.col("flow_lps")),
        "pressure": total(F.col("pressure_bar")),
        "rapid_rises_24h": total(F.col("rapid_rise_flag").cast("int")),
    }
    return with_trailing_aggregates(
        labelled, DAY, aggregates, closed="right"
    ).rows.select(
        *READING_KEY,
        *reading_cols,
        (F.col("flow") / F.col("readings")).alias("mean_flow_24h"),
        (F.col("pressure") / F.col("readings")).alias("mean_pressure_24h"),
        "rapid_rises_24h",
        "next_timestamp",
        "label",
    )


def build_labelled_examples(silver: Timeline) -> DataFrame:
    """Build features and labels for readings that have a next reading, materialised for reuse."""
    features = [expr.alias(name) for name, expr in feature_columns().items()]
    examples = _with_label(silver).rows.select(
        *READING_KEY, *features, "next_timestamp", "label"
    )
    return materialise(examples.where(F.col("label").isNotNull()), "failure-examples")


def train(examples: DataFrame, cut_off: datetime, model_path: str) -> Forecaster:
    """Train on examples whose label timestamp is before the cut-off, and save the model."""
    train_examples = examples.where(
        F.col("next_timestamp") < timestamp_literal(cut_off)
    )
    return Forecaster.train(
        train_examples, list(feature_columns()), model_path, **_FOREST_PARAMS
    )


def backtest(silver: Timeline, cut_off: datetime, model_path: str) -> DataFrame:
    """Train on examples before the cut-off and score those at or after it with the saved model."""
    examples = build_labelled_examples(silver)
    model = train(examples, cut_off, model_path)
    predictions = model.score(
        examples.where(F.col("timestamp") >= timestamp_literal(cut_off))
    )
    scored = materialise(
        predictions.select(*READING_KEY, "label", "score"), "failure-scores"
    )
    report_roc_area(scored, "The next-reading model")
    return scored
