"""Streaming pump failure alerts, emitted without waiting for late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from penstock.operators.dedupe import first_per_key
from penstock.operators.timeline import Timeline, max_aggregate
from penstock.plans.silver import (
    DEFAULT_THRESHOLDS,
    Limits,
    compare_with_previous,
    parse_valid_readings,
)
from penstock.schema import READING_KEY
from penstock.sources.restartable import SnapshotTable
from penstock.streaming.job import StreamingJob, cached

_CANDIDATE_SCHEMA = "seq bigint, site_id string, timestamp timestamp, level_m double, pump_status string"


class LivePumpAlerts(StreamingJob):
    """Emits each alert in the same micro-batch as its reading. Batches arrive in ``seq`` order.

    A reading is accepted if it is not future-dated and its event time is later than that of all
    earlier arrivals for its site. It is compared with the site's last accepted reading, which is
    the only state kept between batches. Alerts are never retracted.
    """

    def __init__(
        self, spark: SparkSession, path: str, thresholds: Limits = DEFAULT_THRESHOLDS
    ) -> None:
        super().__init__(spark, path)
        self.limits = thresholds
        self._last_accepted = SnapshotTable(
            spark, f"{path}/last_accepted", _CANDIDATE_SCHEMA
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        valid_df = parse_valid_readings(stream_df).where(
            F.col("timestamp") <= F.col("received_at")
        )
        candidates_df = valid_df.select("seq", *READING_KEY, "level_m", "pump_status")
        return candidates_df.writeStream.foreachBatch(self._process)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = self._last_accepted.latest(before=batch_id).rows
        with cached(batch_df):
            candidates_df = state_df.unionByName(batch_df)
            self._append("alerts", self._alerts(candidates_df), batch_id)
            latest_first = F.struct(-F.unix_micros("timestamp"), "seq")
            last_accepted_df = first_per_key(candidates_df, ["site_id"], latest_first)
            self._last_accepted.write(last_accepted_df, batch_id)

    def _alerts(self, candidates_df: DataFrame) -> DataFrame:
        # The last accepted row has the latest event time so far, with ties broken by lowest seq.
        # This is a running maximum, so acceptance needs no row-by-row loop.
        sort_key = F.struct(
            "timestamp", F.bitwise_not("seq").alias("seniority"), "level_m"
        )
        accepted = (
            Timeline.of(candidates_df, order="seq", uses_scratch=False)
            .running({"last": max_aggregate(sort_key)})
            .where(F.col("timestamp") > F.col("last.timestamp"))
            .with_columns(
                previous_timestamp=F.col("last.timestamp"),
                previous_level_m=F.col("last.level_m"),
            )
        )
        flagged_df = compare_with_previous(accepted, self.limits).rows
        return flagged_df.where("possible_pump_failure_flag").select(
            "seq",
            *READING_KEY,
            "previous_timestamp",
            "level_m",
            "previous_level_m",
            "level_change_m",
        )

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._table("alerts")
