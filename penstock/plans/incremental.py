"""Incremental updates of the Silver and hourly risk tables, one batch at a time."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from penstock.functions.times import DAY, HOUR, to_micros
from penstock.operators.dedupe import first_per_key
from penstock.operators.layout import distinct_keys_for_join, with_join_hint
from penstock.operators.site_days import SiteDays
from penstock.operators.timeline import Timeline
from penstock.plans.risk import (
    HOURLY_COUNT_COLUMNS,
    HOURLY_KEY,
    HOURLY_SCHEMA,
    hourly_risk,
)
from penstock.plans.silver import (
    CLEAN_COLUMNS,
    FLAGGED_COLUMNS,
    FLAGGED_SCHEMA,
    DEFAULT_THRESHOLDS,
    Limits,
    compare_with_previous,
    build_silver_timeline,
    parse_valid_readings,
)
from penstock.schema import LAG_COLUMNS, READING_FIELDS, READING_KEY
from penstock.sources.files import scratch_path
from penstock.sources.restartable import BUCKET_COLUMN, DailyTable, StagedPartitions
from penstock.sources.tables import Stored, materialise, overwrite

log = logging.getLogger(__name__)

# Suits a small network. For a large one, aim for about 1 GB per date and bucket partition.
SITE_BUCKETS = 4

# Lineage columns for readings uploaded from the field. These readings have no ``seq``.
UPLOAD_COLUMNS = ("file_id", "record_no")

_SILVER_SCHEMA = f"{FLAGGED_SCHEMA}, file_id bigint, record_no int, changed_by string"
_SITE_DAY_KEY = ["site_id", "reading_date"]
_SCORE_COLUMNS = (*HOURLY_COUNT_COLUMNS, "risk_score")


def _hour_bit(timestamp: str) -> Column:
    """Return a 24-bit mask with only the bit for the timestamp's UTC hour set."""
    micros_since_midnight = F.pmod(F.unix_micros(timestamp), F.lit(to_micros(DAY)))
    return F.call_function(
        "shiftleft", F.lit(1), (micros_since_midnight / to_micros(HOUR)).cast("int")
    )


class _ChangeScope(NamedTuple):
    """The site-days and partitions that a change must read, and the subset it may modify."""

    # Site-days in the change's input readings, with the latest ``timestamp`` of each.
    touched: Stored
    # Existing site-days to read, with ``is_altered`` and ``last_at`` available through ``fact``.
    needed: SiteDays
    needed_folders: set[str]
    altered_folders: set[str]


class SilverTable:
    """Silver table partitioned by date and site bucket, always equivalent to a full rebuild.

    A change looks up its site-days and their neighbours in a small index, recomputes lag columns
    for those only, and writes each affected partition once. ``changed_by`` records the last change
    that inserted a row or updated its lag columns. ``site_buckets`` is fixed once rows are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Limits = DEFAULT_THRESHOLDS,
        site_buckets: int = SITE_BUCKETS,
    ) -> None:
        self.table = DailyTable(
            spark, path, _SILVER_SCHEMA, "reading_date", site_buckets
        )
        index_path = f"{path}/_index/site_days"
        index_schema = "site_id string, last_at timestamp"
        self._index = DailyTable(
            spark, index_path, index_schema, "reading_date", site_buckets
        )
        self.limits = thresholds

    def read(self) -> DataFrame:
        """Return the stored readings."""
        return self.table.read().select(*FLAGGED_COLUMNS)

    def changed_by(self, change: str) -> DataFrame:
        """Return the readings last inserted or updated by the given committed change."""
        df = self.table.read_folders(self.table.folders_changed_by(change))
        return df.where(F.col("changed_by") == change)

    def rebuild(self, change: str, raw_df: DataFrame) -> None:
        """Overwrite the table with a full Silver build from the raw rows."""
        silver = build_silver_timeline(raw_df, self.limits).rows.select(
            *FLAGGED_COLUMNS
        )
        df = silver.withColumns({name: F.lit(None) for name in UPLOAD_COLUMNS})
        self.table.rebuild(
            change, self._placed(df.withColumn("changed_by", F.lit(change)))
        )
        self._update_index()

    def merge(self, change: str, raw_df: DataFrame) -> bool:
        """Merge a batch of raw rows. Return False if this change ID is already committed.

        Merging the same rows under another ID repeats the work but modifies no readings.
        """
        return self._add(change, parse_valid_readings(raw_df).select(*CLEAN_COLUMNS))

    def backfill(self, change: str, records: DataFrame) -> None:
        """Insert uploads missing from Silver, keeping the first per key by file and record number.

        An upload never replaces an existing reading, but a later main feed message replaces it.
        """
        if self.table.has_finished(change):
            log.info("%s is already in Silver", change)
            return
        # The records are both counted and merged, so materialise them to parse the files only once.
        records = materialise(records, "uploaded")
        valid_df = parse_valid_readings(records).select(
            *READING_FIELDS, *UPLOAD_COLUMNS
        )
        if self._add(
            change, first_per_key(valid_df, READING_KEY, F.struct(*UPLOAD_COLUMNS))
        ):
            written_count = self.table.read_folders(
                self.table.folders_changed_by(change)
            ).count()
            inserted_count = written_count - self.table.replaced_by(change).count()
            log.info(
                "Inserted %d records and left out %d",
                inserted_count,
                records.count() - inserted_count,
            )

    def stage_withdrawal(
        self, change: str, withdrawn: DataFrame, remaining: DataFrame
    ) -> StagedPartitions:
        """Stage the affected partitions, deleting withdrawn rows and promoting remaining duplicates."""
        deleted_df = materialise(
            parse_valid_readings(withdrawn).select("seq", *READING_KEY), "withdrawn"
        )
        deleted_keys = with_join_hint(deleted_df, deleted_df.count())
        scope = self._reach(deleted_df)
        # There are far fewer sites and site-days than readings, so they pre-filter without a shuffle.
        site_matches_df = remaining.join(
            distinct_keys_for_join(deleted_df, "site_id"), "site_id", "left_semi"
        )
        site_days = with_join_hint(
            scope.touched.rows.select(_SITE_DAY_KEY), scope.touched.row_count
        )
        candidates_df = self._placed(parse_valid_readings(site_matches_df)).join(
            site_days, _SITE_DAY_KEY, "left_semi"
        )
        replacements_df = candidates_df.join(
            deleted_keys, list(READING_KEY), "left_semi"
        ).select(*CLEAN_COLUMNS)
        retained_df = self._needed_rows(scope).join(deleted_keys, "seq", "left_anti")
        return self._stage(
            change, scope, retained_df, materialise(replacements_df, "substitutes")
        )

    def _add(self, change: str, readings: DataFrame) -> bool:
        if self.table.has_finished(change):
            log.info("%s is already in Silver", change)
            return False
        incoming_df = materialise(readings, "arrivals")
        scope = self._reach(incoming_df)
        self.table.commit(
            change, self._stage(change, scope, self._needed_rows(scope), incoming_df)
        )
        self._update_index(scope.touched.rows)
        log.info(
            "Merged %s into Silver, writing %d folders",
            change,
            len(scope.altered_folders),
        )
        return True

    def _placed(self, readings: DataFrame) -> DataFrame:
        return self.table.placed(readings, F.to_date("timestamp"))

    def _update_index(self, incoming_df: DataFrame | None = None) -> None:
        """Sync the index with the last change. Every change calls this first, so none is skipped.

        If that change only added readings, pass the latest new reading per site-day as
        ``incoming_df`` to avoid rescanning the stored readings.
        """
        change = self.table.last_change()
        if change is not None and not self._index.has_finished(change):
            partitions = self.table.folders_changed_by(change)
            if incoming_df is None:
                readings = self.table.read_folders(partitions)
            else:
                index_df = self._index.read_folders(partitions).withColumnRenamed(
                    "last_at", "timestamp"
                )
                readings = index_df.unionByName(
                    self._placed(incoming_df.select(*READING_KEY))
                )
            entries = readings.groupBy(*_SITE_DAY_KEY, BUCKET_COLUMN).agg(
                F.max("timestamp").alias("last_at")
            )
            self._index.commit(change, self._index.stage(change, entries, partitions))

    def _reach(self, readings: DataFrame) -> _ChangeScope:
        """Find the site-days and partitions to read and rewrite for these readings.

        A reading depends on its site's previous reading and affects the next, regardless of the gap.
        """
        self._update_index()
        spark = self.table.spark
        bucket_metrics = {"buckets": F.collect_set(BUCKET_COLUMN)}
        by_site_day = readings.groupBy(
            "site_id", F.to_date("timestamp").alias("reading_date")
        )
        latest_df = self._placed(by_site_day.agg(F.max("timestamp").alias("timestamp")))
        touched = overwrite(latest_df, scratch_path(spark, "touched"), bucket_metrics)
        index_df = self._index.read().where(
            F.col(BUCKET_COLUMN).isin(touched.metrics["buckets"])
        )
        sites = with_join_hint(touched.rows.select("site_id"), touched.row_count)
        site_days = (
            index_df.join(sites, "site_id", "left_semi")
            .unionByName(touched.rows, allowMissingColumns=True)
            .groupBy(*_SITE_DAY_KEY, BUCKET_COLUMN)
            .agg(
                F.max("last_at").alias("last_at"),
                F.max("timestamp").alias("touched_at"),
            )
        )
        site_window = Window.partitionBy("site_id").orderBy("reading_date")
        affects_last_reading = F.col("touched_at") >= F.coalesce(
            "last_at", "touched_at"
        )
        is_altered = F.col("touched_at").isNotNull() | F.lag(affects_last_reading).over(
            site_window
        )
        required_df = (
            site_days.withColumn("is_altered", F.coalesce(is_altered, F.lit(False)))
            .withColumn("precedes_altered", F.lead("is_altered").over(site_window))
            .where("is_altered OR precedes_altered")
        )
        partition = self.table.folder()
        metric_exprs = {
            "needed": F.collect_set(partition),
            "altered": F.collect_set(F.when(F.col("is_altered"), partition)),
            "stored": F.count("last_at"),
        }
        scope_df, _, metrics = overwrite(
            required_df, scratch_path(spark, "reach"), metric_exprs
        )
        existing_df = scope_df.where(F.col("last_at").isNotNull())
        day_metadata = F.struct("is_altered", "last_at")
        return _ChangeScope(
            touched=touched,
            needed=SiteDays.of(
                existing_df, metrics["stored"], F.col("reading_date"), day_metadata
            ),
            needed_folders=set(metrics["needed"]),
            altered_folders=set(metrics["altered"]),
        )

    def _needed_rows(self, scope: _ChangeScope) -> DataFrame:
        existing_df = self.table.read_folders(scope.needed_folders)
        date_col = F.col("reading_date")
        metadata_columns = {
            name: scope.needed.fact(date_col)[name]
            for name in ("is_altered", "last_at")
        }
        return scope.needed.join(existing_df, date_col, "inner").withColumns(
            metadata_columns
        )

    def _stage(
        self,
        change: str,
        scope: _ChangeScope,
        stored: DataFrame,
        incoming_df: DataFrame,
    ) -> StagedPartitions:
        lag_values = F.struct(*LAG_COLUMNS)
        old_lag_values = F.col("old_link")
        passthrough_columns = (
            *CLEAN_COLUMNS,
            *UPLOAD_COLUMNS,
            "changed_by",
            "is_altered",
            "last_at",
        )
        stored = stored.select(*passthrough_columns, lag_values.alias("old_link"))
        incoming_df = incoming_df.withColumn("is_altered", F.lit(True))
        # Deduplicate by lowest seq. Among uploads, which have no seq, prefer the existing row.
        dedupe_order = F.struct(F.col("seq").isNull(), "seq", old_lag_values.isNull())
        combined_df = stored.unionByName(
            incoming_df, allowMissingColumns=True
        ).withColumn("claim", dedupe_order)
        changed_by = F.when(
            old_lag_values == lag_values, F.col("changed_by")
        ).otherwise(change)
        # For an unaltered day preceding an altered one, the lag only needs its last reading.
        is_window_input = F.col("is_altered") | (F.col("timestamp") == F.col("last_at"))
        timeline = Timeline.of(combined_df).transform(
            lambda df: df.where(is_window_input).drop("last_at")
        )
        lagged = timeline.link(["timestamp", "level_m"], keep_lowest="claim")
        silver = compare_with_previous(
            lagged.with_columns(changed_by=changed_by), self.limits
        )
        recomputed_df = self._placed(silver.rows.where("is_altered"))
        # Copy the other sites in these partitions unchanged, without a shuffle or window.
        unchanged_df = self.table.read_folders(scope.altered_folders)
        date_col = F.col("reading_date")
        unchanged_df = scope.needed.join(
            unchanged_df,
            date_col,
            "left_anti",
            scope.needed.fact(date_col)["is_altered"],
        )
        combined_df = unchanged_df.unionByName(
            recomputed_df.drop("old_link", "claim", "is_altered")
        )
        return self.table.stage(change, combined_df, scope.altered_folders)


class HourlyRiskTable:
    """The Gold hourly risk table, updated incrementally from a ``SilverTable``."""

    def __init__(self, silver: SilverTable, path: str) -> None:
        schema = f"{HOURLY_SCHEMA}, inserted_by string, updated_by string"
        spark = silver.table.spark
        num_buckets = silver.table.site_buckets
        self.table = DailyTable(spark, path, schema, "risk_date", num_buckets)
        self.silver = silver

    def rebuild(self, change: str) -> None:
        """Overwrite the table with scores computed from the full Silver table."""
        lineage = {"inserted_by": F.lit(change), "updated_by": F.lit(change)}
        scores_df = hourly_risk(self.silver.read()).withColumns(lineage)
        self.table.rebuild(change, self._placed(scores_df))

    def apply_delivery(self, change: str, raw_df: DataFrame) -> None:
        """Merge raw rows into Silver, then upsert the site-hours in which a reading changed.

        This includes the hour of the reading after a late-arriving one, whose score may decrease.
        """
        self.silver.merge(change, raw_df)
        self.rescore(change, self.silver.changed_by(change))

    def rescore(self, change: str, readings: DataFrame) -> None:
        """Recompute scores for these readings' site-hours, deleting hours no longer in Silver."""
        if self.table.has_finished(change):
            return
        join_keys = list(HOURLY_KEY)
        silver_table = self.silver.table
        # Encode each site-day's hours as a bitmask to filter existing rows without a shuffle.
        by_site_day = readings.groupBy(
            "site_id", F.to_date("timestamp").alias("risk_date")
        )
        site_days = by_site_day.agg(F.bit_or(_hour_bit("timestamp")).alias("hours"))
        date_col = F.col("risk_date")
        site_days = silver_table.placed(
            self.table.placed(site_days, date_col), date_col
        )
        metric_exprs = {
            "own": F.collect_set(self.table.folder()),
            "silver": F.collect_set(silver_table.folder()),
        }
        site_days, row_count, partitions = overwrite(
            site_days, scratch_path(silver_table.spark, "hours"), metric_exprs
        )
        hour_masks = SiteDays.of(site_days, row_count, date_col, F.col("hours"))

        def join_affected_hours(
            df: DataFrame, date_col: Column, timestamp: str, how: str
        ) -> DataFrame:
            return hour_masks.join(
                df,
                date_col,
                how,
                hour_masks.fact(date_col).bitwiseAND(_hour_bit(timestamp)) != 0,
            )

        silver_df = silver_table.read_folders(partitions["silver"])
        affected_df = join_affected_hours(
            silver_df, F.col("reading_date"), "timestamp", "left_semi"
        )
        existing_df = self.table.read_folders(partitions["own"])
        score_struct = F.struct(*_SCORE_COLUMNS)
        old_scores_df = join_affected_hours(
            existing_df, date_col, "hour_start", "left_semi"
        )
        old_scores_df = old_scores_df.withColumn("old", score_struct).drop(
            *_SCORE_COLUMNS
        )
        lineage = {
            "inserted_by": F.coalesce("inserted_by", F.lit(change)),
            "updated_by": F.when(
                score_struct == F.col("old"), F.col("updated_by")
            ).otherwise(change),
        }
        rescored_df = hourly_risk(affected_df).join(old_scores_df, join_keys, "left")
        rescored_df = self._placed(rescored_df.withColumns(lineage).drop("old"))
        combined_df = join_affected_hours(
            existing_df, date_col, "hour_start", "left_anti"
        ).unionByName(rescored_df)
        self.table.commit(
            change, self.table.stage(change, combined_df, partitions["own"])
        )

    def read(self) -> DataFrame:
        """Return the stored scores."""
        return self.table.read().select(*HOURLY_KEY, *_SCORE_COLUMNS)

    def read_with_actions(self, change: str) -> DataFrame:
        """Return the scores with the latest change's ``action``: inserted, updated or unchanged."""
        action = (
            F.when(F.col("inserted_by") == change, "inserted")
            .when(F.col("updated_by") == change, "updated")
            .otherwise("unchanged")
        )
        return self.table.read().select(
            *HOURLY_KEY, *_SCORE_COLUMNS, action.alias("action")
        )

    def _placed(self, hours: DataFrame) -> DataFrame:
        return self.table.placed(hours, F.to_date("hour_start"))
