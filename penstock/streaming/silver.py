"""Streaming jobs for the Silver table, hourly risk and failure scores.

Batches must arrive in ``received_at`` order. Readings that late data may still affect are buffered
in a state table between batches. Keyed state would send a high-frequency logger's entire feed to
one task; a table lets every micro-batch use the same sliced windows as the batch pipeline.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from penstock.functions.times import HOUR, timestamp_literal, to_micros
from penstock.models.forest import Forecaster
from penstock.models.next_reading import feature_columns
from penstock.operators.layout import with_join_hint
from penstock.operators.timeline import Timeline
from penstock.plans.risk import hourly_risk
from penstock.plans.silver import (
    CLEAN_COLUMNS,
    CLEAN_SCHEMA,
    FLAGGED_COLUMNS,
    DEFAULT_THRESHOLDS,
    ALLOWED_LATENESS,
    Limits,
    compare_with_previous,
    is_on_time,
    parse_valid_readings,
)
from penstock.schema import READING_KEY
from penstock.sources.restartable import SnapshotTable
from penstock.streaming.job import StreamingJob

_MIN_TIMESTAMP = -(2**63)


class LiveSilver(StreamingJob):
    """Writes each on-time reading to Silver once no earlier reading can still arrive on time."""

    output = "silver"
    # The watermark advances in whole multiples of this interval.
    release_step = timedelta(microseconds=1)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        limits: Limits = DEFAULT_THRESHOLDS,
        lateness: timedelta = ALLOWED_LATENESS,
    ) -> None:
        super().__init__(spark, path)
        self.limits = limits
        self.lateness = lateness
        # Pending readings, plus each site's last emitted reading as their predecessor.
        self._carried = SnapshotTable(spark, f"{path}/carried", CLEAN_SCHEMA)

    def _derive(self, silver: DataFrame) -> DataFrame:
        """Transform Silver readings into the job's output rows."""
        return silver.select(*FLAGGED_COLUMNS)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return parse_valid_readings(stream).writeStream.foreachBatch(self._process)

    def _horizon(self, valid_df: DataFrame, prev_watermark: int) -> int:
        """Return the watermark in microseconds. No earlier reading can still arrive on time."""
        latest_arrival = valid_df.agg(F.max(F.unix_micros("received_at"))).first()[0]
        if latest_arrival is None:
            return prev_watermark
        cutoff = latest_arrival - to_micros(self.lateness)
        return max(prev_watermark, cutoff - cutoff % to_micros(self.release_step))

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self._carried.latest(before=batch_id)
        prev_watermark = state.facts.get("horizon", _MIN_TIMESTAMP)
        event_time = F.unix_micros("timestamp")
        # The second condition only matters if batches arrive out of order; it keeps Silver consistent.
        is_accepted = is_on_time(self.lateness) & (event_time >= prev_watermark)
        with self._stored(batch_df) as valid_df:
            watermark = self._horizon(valid_df, prev_watermark)
            self._append("off_time", valid_df.where(~is_accepted), batch_id)
            readings = state.rows.select(*CLEAN_COLUMNS).union(
                valid_df.where(is_accepted).select(*CLEAN_COLUMNS)
            )
            finalized = readings.where(event_time < watermark)
            self._append(
                self.output, self._output_from(finalized, prev_watermark), batch_id
            )
            latest_per_site = finalized.groupBy("site_id").agg(
                F.max("timestamp").alias("timestamp")
            )
            with self._stored(
                latest_per_site.withColumn("is_last", F.lit(True))
            ) as latest_keys:
                flagged = readings.join(
                    with_join_hint(latest_keys, latest_keys.count()),
                    list(READING_KEY),
                    "left",
                )
                next_state = flagged.where(F.col("is_last") | (event_time >= watermark))
                self._carried.write(
                    next_state.select(*CLEAN_COLUMNS), batch_id, horizon=watermark
                )

    def _output_from(self, readings: DataFrame, start_micros: int) -> DataFrame:
        """Compute the output from ``start_micros`` on, windowing only the required columns."""
        timeline = Timeline.of(readings, uses_scratch=False)
        linked = timeline.link(["timestamp", "level_m"], keep_lowest="seq")
        silver = compare_with_previous(linked, self.limits).rows
        return self._derive(silver.where(F.unix_micros("timestamp") >= start_micros))

    def finished(self) -> DataFrame:
        """Return the finalized output written so far."""
        return self._table(self.output)

    def off_time(self) -> DataFrame:
        """Return the valid rows that were late or future-dated, for a later batch merge."""
        return self._table("off_time")

    def read(self) -> DataFrame:
        """Return the finalized output plus provisional output for pending readings."""
        state = self._carried.latest()
        pending = self._output_from(state.rows, state.facts["horizon"])
        return self.finished().unionByName(pending)


class LiveHourlyRisk(LiveSilver):
    """Writes each site's hourly risk score once, after the whole hour is finalized."""

    output = "hourly_risk"
    release_step = HOUR

    def _derive(self, silver: DataFrame) -> DataFrame:
        return hourly_risk(silver)


class StreamingFailureScores(LiveSilver):
    """Uses a saved model to predict the probability that the next reading is a failure.

    Scoring begins at ``since``, which is usually where the model's training data ends.
    """

    output = "scores"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model_path: str,
        since: datetime,
        **options,
    ) -> None:
        super().__init__(spark, path, **options)
        self.since = since
        self._model = Forecaster.load(spark, model_path)

    def _derive(self, silver: DataFrame) -> DataFrame:
        scoring_df = silver.where(F.col("timestamp") >= timestamp_literal(self.since))
        return self._model.score(scoring_df.withColumns(feature_columns())).select(
            *READING_KEY, "score"
        )
