"""Gold risk scores and the dashboard tables built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from penstock.functions.keys import asset_type
from penstock.functions.times import HOUR, floor_to
from penstock.plans.silver import build_flag_count_aggs
from penstock.sources.tables import overwrite, read_dataset

# Points per flagged reading, and the cap on the hourly score.
RISK_WEIGHTS = {"possible_failures": 50, "rapid_rises": 20, "high_readings": 10}
MAX_SCORE = 100

# Minimum score for each risk class, in descending order of severity.
RISK_CLASS_THRESHOLDS = {"RED": 70, "AMBER": 30, "GREEN": 0}

HOURLY_KEY = ("site_id", "hour_start")
HOURLY_COUNT_COLUMNS = ("readings", "high_readings", "rapid_rises", "possible_failures")
HOURLY_SCHEMA = """
    site_id string, hour_start timestamp, readings bigint, high_readings bigint,
    rapid_rises bigint, possible_failures bigint, risk_score int
"""


def classify_risk(score: Column) -> Column:
    """Map a score to its risk class: RED, AMBER or GREEN."""
    return F.coalesce(
        *(
            F.when(score >= min_score, name)
            for name, min_score in RISK_CLASS_THRESHOLDS.items()
        )
    )


def hourly_risk(silver: DataFrame) -> DataFrame:
    """Compute flag counts and a risk score for each site and UTC hour that has readings."""
    weighted_sum = sum(
        F.col(count_col) * weight for count_col, weight in RISK_WEIGHTS.items()
    )
    return (
        silver.groupBy("site_id", floor_to("timestamp", HOUR).alias("hour_start"))
        .agg(*build_flag_count_aggs())
        .withColumn("risk_score", F.least(weighted_sum, F.lit(MAX_SCORE)).cast("int"))
    )


def build_hourly_risk(
    spark: SparkSession, silver_path: str, path: str, silver_format: str = "parquet"
) -> DataFrame:
    """Overwrite the hourly risk table with scores computed from Silver, and read it back."""
    return overwrite(
        hourly_risk(read_dataset(spark, silver_path, silver_format)), path
    ).rows


def site_risk(hourly_df: DataFrame) -> DataFrame:
    """Return each site's highest-scoring hour and risk class, breaking ties by earliest hour."""
    worst_hour_df = hourly_df.groupBy("site_id").agg(
        F.min_by("hour_start", F.struct(-F.col("risk_score"), "hour_start")).alias(
            "worst_hour"
        ),
        F.max("risk_score").alias("risk_score"),
    )
    return worst_hour_df.select(
        "site_id",
        asset_type().alias("asset_type"),
        "worst_hour",
        "risk_score",
        classify_risk(F.col("risk_score")).alias("risk_class"),
    )


def kpi_summary(hourly_df: DataFrame) -> DataFrame:
    """Return one row of totals: readings, flagged events and sites per risk class."""
    kpi_source_columns = {
        "total_rows": "readings",
        "rapid_rise_events": "rapid_rises",
        "possible_pump_failure_events": "possible_failures",
    }
    site_totals_df = hourly_df.groupBy("site_id").agg(
        classify_risk(F.max("risk_score")).alias("risk_class"),
        *(
            F.sum(count_col).alias(name)
            for name, count_col in kpi_source_columns.items()
        ),
    )
    return site_totals_df.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in kpi_source_columns),
        F.count("*").alias("site_count"),
        *(
            F.count_if(F.col("risk_class") == c).alias(f"{c.lower()}_sites")
            for c in RISK_CLASS_THRESHOLDS
        ),
    )


def rank_daily_top_sites(hourly_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N sites per date and asset type, ranked by the sum of hourly scores."""
    daily_df = (
        hourly_df.where(F.col("risk_score") > 0)
        .groupBy("site_id", F.to_date("hour_start").alias("risk_date"))
        .agg(F.sum("risk_score").alias("daily_score"))
        .withColumn("asset_type", asset_type())
    )
    # Spark applies the rank limit within each task first, so only the local top N are shuffled.
    rank_window = Window.partitionBy("risk_date", "asset_type").orderBy(
        F.desc("daily_score"), "site_id"
    )
    return (
        daily_df.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("risk_date", "asset_type", "place", "site_id", "daily_score")
    )


def compute_daily_trend(silver: DataFrame) -> DataFrame:
    """Compute level statistics and flag counts for each site and UTC date that has readings."""
    return silver.groupBy("site_id", F.to_date("timestamp").alias("reading_date")).agg(
        F.min("level_m").alias("min_level_m"),
        F.avg("level_m").alias("mean_level_m"),
        F.max("level_m").alias("max_level_m"),
        *build_flag_count_aggs(),
    )
