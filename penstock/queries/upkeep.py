"""Table maintenance queries: upserts, backfills, rollbacks and audits."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penstock.functions.times import timestamp_literal
from penstock.plans.bronze import BronzeTable
from penstock.plans.corrections import find_late_changes, rollback_load
from penstock.plans.incremental import UPLOAD_COLUMNS, HourlyRiskTable, SilverTable
from penstock.plans.sites import SiteHistory
from penstock.queries.inputs import CUT_OFF, load_bronze, load_raw
from penstock.schema import CHANGE_COLUMNS, FLAG_COLUMNS, LAG_COLUMNS, READING_FIELDS
from penstock.sources.files import scratch_path
from penstock.sources.tables import load_table
from penstock.sources.uploads import read_accepted_records


def hourly_risk_upsert(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Write hourly risk as of a cut-off, then upsert only the hours affected by later rows."""
    raw_df = load_raw(spark, data_dir)
    base_dir = scratch_path(spark, "risk-upsert")
    is_before_cut_off = F.col("received_at") < timestamp_literal(cut_off)
    silver = SilverTable(spark, f"{base_dir}/silver")
    hourly_risk = HourlyRiskTable(silver, f"{base_dir}/hourly_risk")
    silver.rebuild("initial", raw_df.where(is_before_cut_off))
    hourly_risk.rebuild("initial")
    hourly_risk.apply_delivery("delivery", raw_df.where(~is_before_cut_off))
    return hourly_risk.read_with_actions("delivery")


def bad_load_rollback(
    spark: SparkSession,
    data_dir: str,
    source_system: str = "radio_rtu",
    day: date = date(2026, 3, 30),
) -> DataFrame:
    """Write Bronze and Silver, roll back one source's daily load, and return the changes."""
    base_dir = scratch_path(spark, "rollback")
    bronze = BronzeTable(spark, f"{base_dir}/bronze")
    silver = SilverTable(spark, f"{base_dir}/silver")
    bronze.backfill(load_bronze(spark, data_dir))
    silver.rebuild("initial", bronze.table.read())
    return rollback_load(bronze, silver, source_system, day, f"{base_dir}/audit")


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver from the main feed, then backfill missing readings from field uploads."""
    path = scratch_path(spark, "silver-backfill")
    SilverTable(spark, path).rebuild("main-feed", load_raw(spark, data_dir))
    silver = SilverTable(spark, path)
    silver.backfill(
        "uploads", read_accepted_records(load_table(spark, data_dir, "scada_files"))
    )
    columns = (
        *READING_FIELDS,
        *UPLOAD_COLUMNS,
        *LAG_COLUMNS,
        *CHANGE_COLUMNS,
        *FLAG_COLUMNS,
    )
    return silver.table.read().select(*columns)


def silver_audit_changes(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Return readings before the cut-off that were added or changed by late-arriving rows."""
    return find_late_changes(load_raw(spark, data_dir), cut_off)


def site_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 site history by merging the site register in two batches."""
    register_df = load_table(spark, data_dir, "site_register")
    median_entry_id = register_df.agg(F.percentile_approx("entry_id", 0.5)).first()[0]
    is_first_batch = F.col("entry_id") <= F.lit(median_entry_id)
    history = SiteHistory(spark, scratch_path(spark, "site-history"))
    history.merge(register_df.where(is_first_batch))
    history.merge(register_df.where(~is_first_batch))
    return history.read()
