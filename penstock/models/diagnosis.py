"""Classify fault types from sensor readings alone, using crew reports as training labels."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penstock.analytics.backtests import get_valid_fault_periods
from penstock.functions.times import DAY, TICK, timestamp_literal, shift_timestamp
from penstock.operators.temporal import summarise_periods
from penstock.operators.timeline import Timeline
from penstock.sources.tables import materialise

log = logging.getLogger(__name__)

# Fault types reported by crews.
FAULT_TYPES = ["pump_failure", "blockage", "pipe_burst", "sensor_fault"]

_REPORT_COLUMNS = ("report_id", "site_id", "fault_type")
# Signals are summed as integer thousandths to keep sums exact. Outliers are clipped to +/-_LARGEST.
_SCALE, _LARGEST = 1000, 1e4


def _signals() -> dict[str, Column]:
    level_change = F.zeroifnull("level_change_m")
    return {
        "level": F.col("level_m"),
        "flow": F.col("flow_lps"),
        "pressure": F.col("pressure_bar"),
        "rise": level_change,
        "movement": F.abs(level_change),
        "unmoved": level_change == 0,
        "pump_on": F.col("pump_status") == "ON",
    }


def _to_thousandths(signal: Column) -> Column:
    clipped = F.greatest(
        F.least(signal.cast("double"), F.lit(_LARGEST)), F.lit(-_LARGEST)
    )
    return F.rint(_SCALE * clipped)


def build_fault_examples(silver: Timeline, reports: DataFrame) -> DataFrame:
    """Build ``mean_`` and ``shift_`` features per signal for each valid report that has readings.

    The mean covers the fault period. The shift is that mean minus the mean of the preceding day.
    """
    periods = get_valid_fault_periods(reports).withColumn(
        "period", F.struct("started_at", "ended_at")
    )
    baseline_bounds = {
        "started_at": shift_timestamp("started_at", -DAY),
        "ended_at": shift_timestamp("started_at", -TICK),
    }
    scaled_signals = {
        name: _to_thousandths(signal) for name, signal in _signals().items()
    }
    all_periods = periods.union(periods.withColumns(baseline_bounds))
    sums = summarise_periods(
        silver, all_periods, scaled_signals | {"readings": F.lit(True)}
    )
    is_fault_period = F.col("started_at") == F.col("period.started_at")

    features = []
    for name in scaled_signals:
        mean = F.try_divide(F.col(name), F.col("readings") * _SCALE)
        fault_mean = F.max(F.when(is_fault_period, mean))
        baseline_mean = F.max(F.when(~is_fault_period, mean))
        features += [
            fault_mean.alias(f"mean_{name}"),
            F.zeroifnull(fault_mean - baseline_mean).alias(f"shift_{name}"),
        ]
    examples = (
        sums.groupBy(*_REPORT_COLUMNS, "period")
        .agg(*features)
        .dropna(subset="mean_level")
    )
    return materialise(examples, "fault-examples")


def train(examples: DataFrame, path: str) -> PipelineModel | None:
    """Fit and save a random forest on the labelled examples. Return None if there are none.

    Examples are weighted by inverse class frequency so that rare fault types are not overlooked.
    """
    labelled = examples.where(F.col("fault_type").isin(FAULT_TYPES))
    class_counts = dict(labelled.groupBy("fault_type").count().collect())
    if not class_counts:
        return None
    label = F.array_position(F.lit(FAULT_TYPES), F.col("fault_type")).cast("int") - 1
    weight = F.get(
        F.lit([1 / class_counts.get(name, 1) for name in FAULT_TYPES]), label
    )
    feature_cols = [
        f"{prefix}_{name}" for name in _signals() for prefix in ("mean", "shift")
    ]
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        RandomForestClassifier(weightCol="weight", numTrees=60, maxDepth=6, seed=0),
    ]
    model = Pipeline(stages=stages).fit(
        labelled.withColumns({"label": label, "weight": weight})
    )
    model.write().overwrite().save(path)
    return model


def diagnose(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each report's ``predicted_type`` and ``score``. Both are null if there is no model."""
    if model is None:
        null_columns = (F.lit(None).cast("string"), F.lit(None).cast("double"))
        return examples.select(*_REPORT_COLUMNS, *null_columns).toDF(
            *_REPORT_COLUMNS, "predicted_type", "score"
        )
    return model.transform(examples).select(
        *_REPORT_COLUMNS,
        F.get(F.lit(FAULT_TYPES), F.col("prediction").cast("int")).alias(
            "predicted_type"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("score"),
    )


def backtest(
    silver: Timeline, reports: DataFrame, cut_off: datetime, path: str
) -> DataFrame:
    """Train on faults that ended before the cut-off and classify those starting at or after it."""
    examples = build_fault_examples(silver, reports)
    model = train(
        examples.where(F.col("period.ended_at") < timestamp_literal(cut_off)), path
    )
    test_examples = examples.where(
        F.col("period.started_at") >= timestamp_literal(cut_off)
    )
    predictions = materialise(diagnose(test_examples, model), "diagnoses")
    is_correct = F.col("predicted_type").eqNullSafe(F.col("fault_type")).cast("double")
    labelled = predictions.where(F.col("fault_type").isin(FAULT_TYPES))
    for fault_type, recall in sorted(
        labelled.groupBy("fault_type").agg(F.avg(is_correct)).collect()
    ):
        log.info("Recall of %s: %.3f", fault_type, recall)
    return predictions
