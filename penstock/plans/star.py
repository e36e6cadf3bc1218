"""The Gold star schema: a fact table of readings with site, date and event dimensions."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penstock.functions.keys import EVENTS, asset_type, date_key, event_key, site_key
from penstock.plans.sites import SITE_ATTRIBUTE_COLUMNS, get_current_sites
from penstock.schema import FLAG_COLUMNS, MEASURES, READING_KEY
from penstock.sources.tables import materialise, overwrite, create_literal_table

# Maps each dashboard count column to the event key it counts.
_EVENT_COUNTS = {"high_level_events": 1, "rapid_rise_events": 2, "failure_events": 3}


class StarSchema(NamedTuple):
    """The four Gold tables. Each is written to a directory named after its field."""

    fact_readings: DataFrame
    dim_site: DataFrame
    dim_date: DataFrame
    dim_event: DataFrame


def fact_readings(silver: DataFrame) -> DataFrame:
    """Build the fact table, with one row per Silver reading."""
    return silver.select(
        *READING_KEY,
        site_key().alias("site_key"),
        date_key(F.to_date("timestamp")).alias("date_key"),
        event_key().alias("event_key"),
        *MEASURES,
        *FLAG_COLUMNS,
    )


def build_site_dimension(readings: DataFrame, register_df: DataFrame) -> DataFrame:
    """Return every site that has valid readings or is registered, with its current attributes."""
    reporting_df = (
        readings.select("site_id").distinct().withColumn("reporting", F.lit(True))
    )
    registered_df = get_current_sites(register_df).withColumn("registered", F.lit(True))
    return reporting_df.join(registered_df, "site_id", "full").select(
        "site_id",
        site_key().alias("site_key"),
        asset_type().alias("asset_type"),
        *SITE_ATTRIBUTE_COLUMNS,
        F.col("reporting").isNotNull().alias("reporting"),
        F.col("registered").isNotNull().alias("registered"),
    )


def build_date_dimension(readings: DataFrame) -> DataFrame:
    """Return every date from the first valid reading to the last, including dates with no data."""
    bounds_df = readings.agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    dates = F.sequence(F.to_date("first"), F.to_date("last"))
    return bounds_df.select(F.explode(dates).alias("calendar_date")).select(
        date_key("calendar_date").alias("date_key"),
        "calendar_date",
        F.year("calendar_date").alias("year"),
        F.month("calendar_date").alias("month"),
        F.dayofmonth("calendar_date").alias("day"),
    )


def event_dimension(spark: SparkSession) -> DataFrame:
    """Return the four event types, from normal to possible pump failure."""
    return create_literal_table(
        spark, "event_key int, event_name string", enumerate(EVENTS)
    )


def validate_star_schema(star: StarSchema) -> None:
    """Raise ``ValueError`` if a dimension has duplicate keys or lacks a key the facts reference."""
    dimensions = {
        "site_key": star.dim_site,
        "date_key": star.dim_date,
        "event_key": star.dim_event,
    }
    # Check all three dimensions in one aggregation over keys to avoid joining the fact table.
    key_combinations_df = star.fact_readings.select(*dimensions).distinct()
    fact_keys_df = key_combinations_df.select(
        *(F.col(key).cast("string") for key in dimensions)
    )
    key_dfs = [
        fact_keys_df.unpivot([], list(dimensions), "key", "value").withColumn(
            "rows", F.lit(0)
        )
    ]
    key_dfs += [
        dim_df.select(F.lit(key), F.col(key).cast("string"), F.lit(1))
        for key, dim_df in dimensions.items()
    ]
    violations_df = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("key", "value")
        .agg(F.sum("rows").alias("rows"))
        .where(F.col("rows") != 1)
        .groupBy("key")
        .agg(
            F.count_if(F.col("rows") > 1).alias("repeated"),
            F.count_if(F.col("rows") == 0).alias("absent"),
        )
    )
    errors = [
        f"{violation.key} has {violation.repeated} repeated and {violation.absent} absent values"
        for violation in violations_df.collect()
    ]
    if errors:
        raise ValueError(
            "The dimensions do not fit the facts: " + "; ".join(sorted(errors))
        )


def build_star_schema(
    silver: DataFrame, register_df: DataFrame, path: str
) -> StarSchema:
    """Overwrite the four Gold tables under ``path`` from stored Silver, and read them back.

    Keys are validated first, using a copy of the dimensions and one fact row per key combination,
    so a validation failure leaves the existing tables intact.
    """
    facts = fact_readings(silver)
    grouped_facts = facts.groupBy("site_id", "site_key", "date_key", "event_key")
    fact_keys_df = materialise(
        grouped_facts.agg(F.min("timestamp").alias("timestamp")), "fact-keys"
    )
    star = StarSchema(
        fact_readings=facts,
        dim_site=materialise(
            build_site_dimension(fact_keys_df, register_df), "site-dimension"
        ),
        dim_date=build_date_dimension(fact_keys_df),
        dim_event=event_dimension(silver.sparkSession),
    )
    validate_star_schema(star._replace(fact_readings=fact_keys_df))
    return StarSchema(
        *(overwrite(df, f"{path}/{name}").rows for name, df in star._asdict().items())
    )


def count_events_by_site_day(facts: DataFrame) -> DataFrame:
    """Count fact rows per site and date, in total and by event type."""
    return facts.groupBy("site_id", "date_key").agg(
        F.count("*").alias("readings"),
        *(
            F.count_if(F.col("event_key") == key).alias(name)
            for name, key in _EVENT_COUNTS.items()
        ),
    )


def rollup_events(site_days: DataFrame, sites: DataFrame) -> DataFrame:
    """Roll up site-day counts by operating area, asset type and date, with all subtotals.

    ``depth`` is the number of grouping columns, which distinguishes a null area from a subtotal.
    """
    rollup_columns = ("operating_area", "asset_type", "date_key")
    rollup_df = (
        site_days.join(sites, "site_id")
        .rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("readings").alias("readings"),
            F.count_distinct("site_id").alias("sites"),
            *(F.sum(name).alias(name) for name in _EVENT_COUNTS),
        )
    )
    # A rollup of empty input returns no rows, but the dashboard always expects a grand total.
    grand_total_df = create_literal_table(sites.sparkSession, "depth int", [(0,)])
    count_columns = ["readings", "sites", *_EVENT_COUNTS]
    combined_df = rollup_df.unionByName(
        grand_total_df, allowMissingColumns=True
    ).fillna(0, count_columns)
    return combined_df.groupBy("depth", *rollup_columns).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
