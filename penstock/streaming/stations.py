"""Track the latest reading per river station from a stream of API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from penstock.plans.stations import (
    recency_sort_key,
    extract_river_readings,
    parse_station_items,
)
from penstock.sources.restartable import SnapshotTable
from penstock.streaming.job import StreamingJob

_LATEST_SCHEMA = """
    station_id string, reading_time timestamp, reading double,
    fetched_at timestamp, response_id bigint, item_no int
"""


class LiveStationLevels(StreamingJob):
    """Maintains a table of each station's latest reading. Responses may arrive in any order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._latest = SnapshotTable(spark, f"{path}/latest", _LATEST_SCHEMA)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return extract_river_readings(
            parse_station_items(stream)
        ).writeStream.foreachBatch(self._merge)

    def _merge(self, readings: DataFrame, batch_id: int) -> None:
        candidates = self._latest.latest(before=batch_id).rows.unionByName(readings)
        latest_row = F.max_by(
            F.struct("*"), F.struct("reading_time", recency_sort_key())
        ).alias("newest")
        merged = candidates.groupBy("station_id").agg(latest_row).select("newest.*")
        self._latest.write(merged, batch_id)

    def read(self) -> DataFrame:
        """Return the latest reading for each station."""
        return self._latest.latest().rows.select(
            "station_id", "reading_time", "reading"
        )
