"""River stations: the typed station table, incremental upserts, and reading history."""

from __future__ import annotations

import logging
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from penstock.functions.parsing import parse_number, parse_timestamp, quoted
from penstock.operators.dedupe import first_per_key
from penstock.operators.guards import require_rows
from penstock.operators.layout import evaluate_once
from penstock.plans.gates import STATIONS_GATE
from penstock.schema import STATION_COLUMNS, STATION_FIELDS
from penstock.sources.files import scratch_path
from penstock.sources.restartable import SnapshotTable
from penstock.sources.station_json import classify_responses, item_text, explode_items
from penstock.sources.tables import overwrite

log = logging.getLogger(__name__)

_PARSERS = {
    "latitude": parse_number,
    "longitude": parse_number,
    "latest_reading": parse_number,
    "latest_reading_time": parse_timestamp,
}
_ATTRIBUTE_COLUMNS = STATION_COLUMNS[1:]
_CURRENT_SCHEMA = """
    station_id string, station_name string, latitude double, longitude double,
    river_name string, catchment_name string, town string,
    latest_reading double, latest_reading_time timestamp,
    first_seen_at timestamp, fetched_at timestamp, response_id bigint, item_no int
"""


def _parse_field(raw_col: Column, name: str) -> Column:
    return (_PARSERS[name](raw_col) if name in _PARSERS else raw_col).alias(name)


@cache
def _station_columns() -> tuple[Column, ...]:
    return tuple(
        _parse_field(item_text(path), name) for path, name in STATION_FIELDS.items()
    )


def recency_sort_key() -> Column:
    """Return an oldest-to-newest sort key. Within a response, the first item ranks as newest."""
    return F.struct(
        "fetched_at", "response_id", (-F.col("item_no")).alias("precedence")
    )


def parse_station_items(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per item and parse the nine station columns."""
    items = explode_items(classify_responses(responses))
    return items.select("response_id", "item_no", "fetched_at", *_station_columns())


def deduplicate_stations(items: DataFrame) -> DataFrame:
    """Keep the first item per station ID. Null IDs are treated as a single key."""
    deduplicated = first_per_key(
        items, ["station_id"], F.struct("response_id", "item_no")
    )
    return deduplicated.select(*STATION_COLUMNS)


def get_valid_stations(items: DataFrame) -> DataFrame:
    """Return the stations that pass the quality gate.

    IDs are unique after deduplication, so only the row-level rules need checking.
    """
    return deduplicate_stations(items).where(STATIONS_GATE.passes_row_rules())


def standardise_extract(extract: DataFrame, order_col: str) -> DataFrame:
    """Standardise a flat extract whose column names are the API's dotted field paths.

    Station fields that are present are renamed and parsed, and all other columns are dropped.
    If the extract has station IDs, keep the first row per ID, ordered by ``order_col``.
    """
    require_rows(extract, "The station extract")
    parsed_columns = [
        _parse_field(F.col(quoted(path)), name)
        for path, name in STATION_FIELDS.items()
        if path in extract.columns
    ]
    stations = extract.select(order_col, *parsed_columns)
    if "station_id" in stations.columns:
        stations = first_per_key(stations, ["station_id"], order_col)
    return stations.drop(order_col)


def ingest_stations(responses: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the stations in these responses and read the result back.

    Invalid responses are skipped and counted. If none is valid, raise ``ValueError`` and leave
    the existing data unchanged.
    """
    # The outer explode emits one row with a null item_no per invalid response, for counting.
    items = classify_responses(responses).select(
        "response_id", F.posexplode_outer("items").alias("item_no", "item")
    )
    is_skipped = F.col("item_no").isNull()
    staged = overwrite(
        items.select("response_id", "item_no", *_station_columns()),
        scratch_path(responses.sparkSession, "station-items"),
        {"skipped": F.count_if(is_skipped)},
    )
    log.info("Skipped %d unusable responses", staged.metrics["skipped"])
    if staged.row_count == staged.metrics["skipped"]:
        raise ValueError("The responses hold no station record")

    null_counts = {name: F.count_if(F.col(name).isNull()) for name in STATION_COLUMNS}
    result = overwrite(
        deduplicate_stations(staged.rows.where(~is_skipped)), path, null_counts
    )
    log.info("Missing values in each station column: %s", result.metrics)
    return result.rows


def extract_river_readings(items: DataFrame) -> DataFrame:
    """Extract readings with a non-null ``station_id``, ``reading`` and ``reading_time``."""
    readings = items.select(
        "station_id",
        F.col("latest_reading_time").alias("reading_time"),
        F.col("latest_reading").alias("reading"),
        "fetched_at",
        "response_id",
        "item_no",
    )
    return evaluate_once(readings, "station_id", "reading_time", "reading").dropna()


def build_reading_history(items: DataFrame) -> DataFrame:
    """Build a level time series per station, using the latest poll for revised readings."""
    return (
        extract_river_readings(items)
        .groupBy("station_id", "reading_time")
        .agg(
            F.max_by("reading", recency_sort_key()).alias("reading"),
            F.min("fetched_at").alias("first_fetched_at"),
            (F.min("reading") != F.max("reading")).alias("revised"),
        )
    )


class CurrentStations:
    """An incrementally updated table holding the latest record for every station seen.

    Each row tracks its source item, so merges are idempotent and polls can be applied in any
    order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(spark, path, _CURRENT_SCHEMA)

    def merge(self, responses: DataFrame) -> None:
        """Upsert stations by ID. Existing stations absent from the responses are retained."""
        current = self._table.latest()
        batch = parse_station_items(responses).where(F.col("station_id").isNotNull())
        candidates = current.rows.unionByName(
            batch.withColumn("first_seen_at", batch.fetched_at)
        )
        record = F.struct(*_ATTRIBUTE_COLUMNS, "fetched_at", "response_id", "item_no")
        merged = candidates.groupBy("station_id").agg(
            F.max_by(record, recency_sort_key()).alias("newest"),
            F.min("first_seen_at").alias("first_seen_at"),
        )
        stations = merged.select("station_id", "newest.*", "first_seen_at")
        self._table.write(stations, current.version + 1)

    def read(self) -> DataFrame:
        """Return the current stations with their first-seen and last-seen timestamps."""
        return self._table.latest().rows.select(
            *STATION_COLUMNS, "first_seen_at", F.col("fetched_at").alias("last_seen_at")
        )
