"""Roll back bad loads and audit the effect of late-arriving data on closed periods."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penstock.functions.times import timestamp_literal
from penstock.operators.layout import distinct_keys_for_join
from penstock.operators.timeline import Timeline, max_aggregate
from penstock.plans.bronze import BronzeTable
from penstock.plans.incremental import SilverTable
from penstock.plans.silver import (
    DEFAULT_THRESHOLDS,
    Limits,
    build_flag_columns,
    compute_level_change,
    build_valid_timeline,
)
from penstock.schema import LAG_COLUMNS, READING_KEY
from penstock.sources.tables import overwrite, read_parquet


def _get_rollback_effects(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    def select_snapshot(silver_df: DataFrame, snapshot: str) -> DataFrame:
        return silver_df.select(
            *READING_KEY,
            F.col("seq").alias(f"seq_{snapshot}"),
            F.struct(*LAG_COLUMNS).alias(f"link_{snapshot}"),
            F.col("level_change_m").alias(f"change_{snapshot}_m"),
            F.col("possible_pump_failure_flag").alias(f"failure_{snapshot}"),
        )

    effect = (
        F.when(F.col("seq_after").isNull(), "deleted")
        .when(F.col("seq_before") != F.col("seq_after"), "replaced")
        .when(F.col("link_before") != F.col("link_after"), "relinked")
    )
    joined_df = select_snapshot(before_df, "before").join(
        select_snapshot(after_df, "after").hint("merge"), list(READING_KEY), "left"
    )
    return joined_df.where(effect.isNotNull()).select(
        *READING_KEY,
        effect.alias("effect"),
        "change_before_m",
        "change_after_m",
        "failure_before",
        "failure_after",
    )


def get_rollback_name(source_system: str, day: date) -> str:
    """Return the change name under which the tables record a rollback."""
    return f"withdraw-{source_system}-{day}"


def rollback_load(
    bronze: BronzeTable,
    silver: SilverTable,
    source_system: str,
    day: date,
    audit_path: str,
) -> DataFrame:
    """Delete one source system's rows for a load date from Bronze, and update Silver to match.

    Returns the Silver readings that were deleted, replaced by a duplicate, or linked to a different
    previous reading. These and the deleted Bronze rows are saved under ``audit_path`` before the
    tables change, so an interrupted run is safe to retry.
    """
    spark = bronze.table.spark
    change_name = get_rollback_name(source_system, day)
    deleted_rows_path = f"{audit_path}/withdrawn_rows"
    effects_path = f"{audit_path}/silver_effects"

    if not bronze.table.has_finished(change_name):
        load_df = bronze.table.read([day])
        is_from_source = F.col("source_system").eqNullSafe(source_system)
        overwrite(load_df.where(is_from_source), deleted_rows_path)
        staged_bronze = bronze.table.stage(
            change_name, load_df.where(~is_from_source), [bronze.table.day_folder(day)]
        )
        bronze.table.commit(change_name, staged_bronze)

    if not silver.table.has_finished(change_name):
        deleted_df = read_parquet(spark, deleted_rows_path)
        staged_silver = silver.stage_withdrawal(
            change_name, deleted_df, remaining=bronze.table.read()
        )
        affected_sites_df = distinct_keys_for_join(deleted_df, "site_id")
        snapshot_dfs = (
            silver.table.read_folders(staged_silver.folders),
            staged_silver.rows,
        )
        before_df, after_df = (
            df.join(affected_sites_df, "site_id", "left_semi") for df in snapshot_dfs
        )
        overwrite(_get_rollback_effects(before_df, after_df), effects_path)
        silver.table.commit(change_name, staged_silver)

    return read_parquet(spark, effects_path)


def find_late_changes(
    raw_df: DataFrame, cutoff: datetime, thresholds: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return readings timestamped before the cutoff that late-arriving rows added or changed.

    Both Silver snapshots (as of the cutoff and current) are computed in one pass, without a join.
    """
    valid_timeline = build_valid_timeline(raw_df)
    reading = F.struct("timestamp", "level_m", "pump_status")
    on_time_seq = F.when(F.col("received_at") < timestamp_literal(cutoff), F.col("seq"))
    snapshots_df = (
        valid_timeline.rows.where(F.col("timestamp") < timestamp_literal(cutoff))
        .groupBy(*READING_KEY)
        .agg(
            F.min_by(reading, on_time_seq).alias("then"),
            F.min_by(reading, "seq").alias("now"),
        )
    )
    snapshot_names = ("then", "now")
    lagged_timeline = Timeline.of(snapshots_df, slicing=valid_timeline.slicing).running(
        {
            f"before_{snapshot}": max_aggregate(F.col(snapshot))
            for snapshot in snapshot_names
        }
    )

    def build_comparison_struct(snapshot: str) -> Column:
        current_reading = F.col(snapshot)
        previous_reading = F.col(f"before_{snapshot}")
        return F.struct(
            current_reading.alias("own"),
            previous_reading.dropFields("pump_status").alias("before"),
        )

    level_changes = {}
    rise_flags = {}
    failure_flags = {}
    for snapshot in snapshot_names:
        level_col = f"{snapshot}.level_m"
        change_col = f"change_{snapshot}_m"
        flags = build_flag_columns(
            thresholds, level_col, change_col, f"{snapshot}.pump_status"
        )
        has_reading = F.col(snapshot).isNotNull()
        level_changes[change_col] = compute_level_change(
            F.col(level_col), F.col(f"before_{snapshot}.level_m")
        )
        rise_flags[f"rise_{snapshot}"] = F.when(has_reading, flags["rapid_rise_flag"])
        failure_flags[f"failure_{snapshot}"] = F.when(
            has_reading, flags["possible_pump_failure_flag"]
        )

    effect = F.when(F.col("then").isNull(), "added").otherwise("changed")
    return (
        lagged_timeline.rows.where(
            build_comparison_struct("then") != build_comparison_struct("now")
        )
        .withColumns(level_changes)
        .withColumns(rise_flags | failure_flags)
        .select(
            *READING_KEY,
            effect.alias("effect"),
            *level_changes,
            *rise_flags,
            *failure_flags,
        )
    )
