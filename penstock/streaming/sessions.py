"""Alarm incident and site outage detection using per-site session windows.

Spark emits a session once the watermark passes its end, and keeps open sessions in the state
store, where they can also be read. Each task merges its own rows into sessions before the shuffle
(see ``penstock.session``), so a high-frequency logger shuffles a few sessions instead of every row.
Batches must arrive in ``received_at`` order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from penstock.analytics.sensors import FRESHNESS_THRESHOLD
from penstock.functions.parsing import empty_to_null
from penstock.functions.times import HOUR, to_interval_string, shift_timestamp
from penstock.plans.silver import (
    DEFAULT_THRESHOLDS,
    ALLOWED_LATENESS,
    Limits,
    is_on_time,
    parse_valid_readings,
)
from penstock.streaming.job import StreamingJob

# Watermarks have millisecond precision, and a row exactly at a session's end still extends it.
_WATERMARK_MARGIN = timedelta(milliseconds=1)


def _read_open_sessions(job: StreamingJob) -> DataFrame:
    return job.spark.read.format("statestore").load(job.checkpoint).select("value.*")


class LiveIncidents(StreamingJob):
    """Sessionizes high-level alarms raised while the pump is on into incidents."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_gap: timedelta = HOUR,
        limits: Limits = DEFAULT_THRESHOLDS,
        lateness: timedelta = ALLOWED_LATENESS,
    ) -> None:
        super().__init__(spark, path)
        self.max_gap = max_gap
        self.limits = limits
        self.lateness = lateness

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        is_alarm = (F.col("level_m") > self.limits.high_m) & (
            F.col("pump_status") == "ON"
        )
        sessions = (
            parse_valid_readings(stream)
            .where(is_on_time(self.lateness))
            .withWatermark(
                "timestamp", to_interval_string(self.lateness + _WATERMARK_MARGIN)
            )
            # Referencing the event time prevents filter pushdown below the watermark, so non-alarm
            # readings advance it too and an incident closes without waiting for another alarm.
            .where(F.when(is_alarm, F.col("timestamp")).isNotNull())
            .groupBy(
                "site_id",
                F.session_window("timestamp", to_interval_string(self.max_gap)),
            )
            # Match the state store's column names so open and closed sessions share a schema.
            .agg(F.count("*").alias("count"), F.max("level_m").alias("max"))
        )
        writer = self._incidents(sessions).writeStream
        return writer.format("parquet").option("path", f"{self.path}/incidents")

    def _incidents(self, sessions: DataFrame) -> DataFrame:
        return sessions.select(
            "site_id",
            F.col("session_window.start").alias("started_at"),
            shift_timestamp("session_window.end", -self.max_gap).alias("ended_at"),
            F.col("count").alias("alarms"),
            F.col("max").alias("peak_level_m"),
        )

    def closed(self) -> DataFrame:
        """Return the incidents that can no longer be extended by an on-time alarm."""
        return self._table("incidents")

    def read(self) -> DataFrame:
        """Return both closed and open incidents."""
        return self.closed().unionByName(self._incidents(_read_open_sessions(self)))


class LiveSilences(StreamingJob):
    """Reports an outage when a site sends no rows, valid or invalid, for longer than ``limit``."""

    def __init__(
        self, spark: SparkSession, path: str, limit: timedelta = FRESHNESS_THRESHOLD
    ) -> None:
        super().__init__(spark, path)
        self.limit = limit

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        # Rows without a site ID count as activity for no site, but still advance the watermark.
        sessions = (
            stream.select(empty_to_null("site_id").alias("site_id"), "received_at")
            .withWatermark("received_at", to_interval_string(_WATERMARK_MARGIN))
            .groupBy(
                "site_id",
                F.session_window("received_at", to_interval_string(self.limit)),
            )
            .count()
        )
        writer = self._spells(sessions).writeStream
        return writer.format("parquet").option("path", f"{self.path}/ended_spells")

    def _spells(self, sessions: DataFrame) -> DataFrame:
        return sessions.select(
            "site_id",
            F.col("session_window.start").alias("first_heard_at"),
            shift_timestamp("session_window.end", -self.limit).alias("last_heard_at"),
        )

    def reported(self) -> DataFrame:
        """Return the outages reported so far. Each is written as soon as it exceeds the limit."""
        return self._table("ended_spells").dropna().select("site_id", "last_heard_at")

    def read(self) -> DataFrame:
        """Return every outage with the time the site resumed, or null if it is ongoing."""
        open_sessions = self._spells(_read_open_sessions(self))
        max_received_at = open_sessions.agg(F.max("last_heard_at")).scalar()
        # A site has at most one session per ``limit`` interval, so a plain window is safe from skew.
        site_window = Window.partitionBy("site_id").orderBy("first_heard_at")
        return (
            self._table("ended_spells")
            .unionByName(open_sessions)
            .dropna()
            .withColumn("resumed_at", F.lead("first_heard_at").over(site_window))
            .where(shift_timestamp("last_heard_at", self.limit) < max_received_at)
            .drop("first_heard_at")
        )
