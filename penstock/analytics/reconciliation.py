"""Reconciliation of raw rows with Silver and the quality gate, and referential integrity checks."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penstock.functions.parsing import missing_to_null
from penstock.operators.dedupe import first_per_key
from penstock.plans.gates import READINGS_GATE
from penstock.plans.silver import is_valid, parse_readings, parse_valid_readings
from penstock.schema import MEASURES, READING_KEY


def reconcile_silver(raw: DataFrame) -> DataFrame:
    """Count the rows that are invalid, duplicates or kept in Silver, per load date and feed."""
    group_cols = ["load_date", "source_system"]
    parsed = parse_readings(raw).withColumn("load_date", F.to_date("received_at"))
    # Give each invalid row a unique key so that only valid rows are deduplicated.
    keyed = parsed.select(
        *READING_KEY,
        *group_cols,
        "seq",
        F.when(~is_valid(), F.col("seq")).alias("invalid_seq"),
    )
    deduplicated = first_per_key(keyed, [*READING_KEY, "invalid_seq"], "seq")
    status = F.when(F.col("invalid_seq").isNull(), "silver").otherwise("invalid")
    labelled = deduplicated.select(*group_cols, status.alias("fate")).union(
        parsed.select(*group_cols, F.lit("bronze"))
    )
    bronze_count, invalid_count, silver_count = (
        F.count_if(F.col("fate") == name) for name in ("bronze", "invalid", "silver")
    )
    return labelled.groupBy(*group_cols).agg(
        bronze_count.alias("bronze_rows"),
        invalid_count.alias("invalid_rows"),
        (bronze_count - invalid_count - silver_count).alias("duplicate_rows"),
        silver_count.alias("silver_rows"),
    )


def gate_silver_differences(raw: DataFrame) -> DataFrame:
    """Return the raw rows kept by either the quality gate or Silver but not both, with the reason.

    Each keeps at most one row per site and timestamp, so a single aggregation finds both
    selected rows without a join.
    """
    validated = READINGS_GATE.convert(raw, received=F.struct("*")).select(
        "received.*", READINGS_GATE.passes_row_rules().alias("passes")
    )
    seq_if_valid = F.col("seq_if_valid")
    mismatches = (
        parse_readings(validated)
        .withColumn("seq_if_valid", F.when(is_valid(), F.col("seq")))
        .groupBy(*READING_KEY)
        .agg(
            F.when(F.min_by("passes", "seq"), F.min("seq")).alias("gate"),
            F.min(seq_if_valid).alias("silver"),
            F.min_by("passes", seq_if_valid).alias("silver_choice_passes"),
        )
        .where(~F.col("gate").eqNullSafe(F.col("silver")))
    )
    reason = (
        F.when(F.col("kept_by") == "gate", "invalid_pressure")
        .when(missing_to_null("site_id").isNull(), "missing_site_id")
        .when(~F.col("silver_choice_passes"), "invalid_pump_status")
        .otherwise(READINGS_GATE.duplicate_rule)
    )
    return (
        mismatches.unpivot(
            [*READING_KEY, "silver_choice_passes"], None, "kept_by", "seq"
        )
        .where(F.col("seq").isNotNull())
        .select("seq", *READING_KEY, "kept_by", reason.alias("reason"))
    )


def conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Return readings whose valid duplicates conflict, so deduplication order matters."""
    versions = (
        parse_valid_readings(raw)
        .groupBy(*READING_KEY, *MEASURES, "pump_status")
        .agg(F.count("*").alias("copies"), F.min("seq").alias("seq"))
    )
    readings = versions.groupBy(*READING_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("seq").alias("kept_seq"),
        F.min("level_m").alias("min_level_m"),
        F.max("level_m").alias("max_level_m"),
    )
    return readings.where(F.col("versions") > 1)


def count_orphans(
    children: Mapping[str, DataFrame], parent: DataFrame, key: str
) -> DataFrame:
    """Count the rows and keys in each child table that have no match in the parent."""
    parent_keys = parent.select(key).distinct().withColumn("_known", F.lit(True))
    row_count = F.col("count")
    is_orphan = F.col(key).isNotNull() & F.col("_known").isNull()

    def check_child(name: str, child: DataFrame) -> DataFrame:
        # Pre-aggregate to one row per key so that large sites do not skew the join.
        key_counts = child.groupBy(key).count().join(parent_keys, key, "left")
        return key_counts.agg(
            F.lit(name).alias("child_table"),
            F.sum(row_count).alias("checked_rows"),
            F.sum(F.when(F.col(key).isNull(), row_count)).alias("null_keys"),
            F.sum(F.when(is_orphan, row_count)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )

    return reduce(
        DataFrame.union, [check_child(*child) for child in children.items()]
    ).fillna(0)


def reconcile_sites(
    passed: DataFrame, rejected: DataFrame, silver: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Summarise each site's row counts by stage, event counts and maximum risk score.

    Site ids are normalised the same way as in the quality gate.
    """
    one = F.lit(1)
    site = missing_to_null("site_id").alias("site_id")
    stages = [
        passed.select(site, one.alias("passed_rows")),
        rejected.select(site, one.alias("rejected_rows")),
        silver.select(site, one.alias("silver_rows")),
        hourly.select(site, "rapid_rises", "possible_failures", "risk_score"),
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), stages)
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:-1]]
    return combined.groupBy("site_id").agg(
        *sums, F.max("risk_score").alias("risk_score")
    )
