"""Data quality gates for readings and stations.

The readings gate is stricter about spelling than the Silver cleaning step and more lenient about
pressure. It also counts a row as a duplicate even if the earlier row with that key was rejected.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from penstock.functions.geo import valid_latitude, valid_longitude
from penstock.functions.parsing import (
    missing_to_null,
    parse_number,
    parse_timestamp,
    quoted,
)
from penstock.operators.guards import require_columns
from penstock.operators.rules import (
    QualityReport,
    Rules,
    failed_rules,
    fails,
    has_passed,
    quality_metrics,
)
from penstock.schema import GATE_REQUIRED_COLUMNS, PUMP_STATUSES, READING_KEY
from penstock.sources.arrival import with_arrival_order
from penstock.sources.csv_files import read_feed
from penstock.sources.files import scratch_path
from penstock.sources.tables import (
    overwrite,
    read_parquet,
    read_dataset,
    create_literal_table,
)


@dataclass(frozen=True)
class QualityGate:
    """Row-level rules and a duplicate-key rule, each evaluated against the full input."""

    dataset: str
    required: tuple[str, ...]
    # Returns the type conversion expression for each column that the gate converts.
    conversions: Callable[[DataFrame], dict[str, Column]]
    # Returns the row-level rules, which are evaluated after type conversion.
    row_rules: Callable[[], Rules]
    duplicate_rule: str
    key: tuple[str, ...]
    # A unique column whose lowest value identifies the first row per key. If file-based input
    # lacks this column, it is generated from file name and then row position.
    order: str

    @property
    def rule_names(self) -> list[str]:
        """All rule names, in the order in which failures are reported."""
        return [*self.row_rules(), self.duplicate_rule]

    def convert(self, rows: DataFrame, **extra_cols: Column) -> DataFrame:
        """Apply the type conversions. Extra columns are computed from the raw values."""
        require_columns(rows, self.required, self.dataset)
        return rows.withColumns(self.conversions(rows) | extra_cols)

    def passes_row_rules(self) -> Column:
        """Return a predicate for converted rows that pass all rules, ignoring duplicate keys."""
        return ~reduce(operator.or_, map(fails, self.row_rules().values()))

    def judge(self, rows: DataFrame) -> DataFrame:
        """Convert all rows and add ``failed_rules``. Failed rows keep raw values in ``received``.

        The first row per key is found by aggregation and joined back on the unique order column
        rather than the key, so heavily duplicated keys do not skew the join.
        """
        rows = self._ordered(rows)
        first_rows_df = (
            self.convert(rows)
            .groupBy(*self.key)
            .agg(F.min(self.order).alias(self.order))
        )
        # Nearly every row is the first for its key, so this side is too large to broadcast.
        markers_df = first_rows_df.select(
            self.order, F.lit(False).alias("_repeat")
        ).hint("merge")
        flagged_df = rows.join(markers_df, self.order, "left").fillna(True, "_repeat")
        return self.judge_marked(flagged_df, "_repeat")

    def judge_marked(self, rows: DataFrame, duplicate_flag_col: str) -> DataFrame:
        """Validate like ``judge``, for rows that already have a duplicate flag column."""
        raw_values = F.struct(
            *(quoted(name) for name in rows.columns if name != duplicate_flag_col)
        )
        rule_failures = failed_rules(
            {**self.row_rules(), self.duplicate_rule: F.col(duplicate_flag_col)}
        )
        return (
            self.convert(rows, received=raw_values)
            .withColumn("failed_rules", rule_failures)
            .withColumn("received", F.when(~has_passed(), F.col("received")))
            .drop(duplicate_flag_col)
        )

    def quarantine(self, rows: DataFrame, path: str) -> DataFrame:
        """Write the rejected rows with their raw values, and read them back."""
        return overwrite(get_rejected_rows(self.judge(rows)), path).rows

    def run(self, rows: DataFrame, path: str) -> tuple[DataFrame, QualityReport]:
        """Write the valid rows and collect the report metrics in the same pass."""
        rows = self._ordered(rows)
        observation = Observation()
        per_key_df = self._per_key(rows).observe(observation, *self._totals())
        passed_df = per_key_df.where("_first_passes").select(*self.key, "_first.*")
        write_result = overwrite(passed_df.select(*map(quoted, rows.columns)), path)
        report = QualityReport.from_metrics(
            self.dataset, self.rule_names, observation.get
        )
        return write_result.rows, report

    def split(self, rows: DataFrame, path: str) -> QualityReport:
        """Write converted valid rows to ``passed`` and raw invalid rows to ``rejected``."""
        scratch_dir = scratch_path(rows.sparkSession, "judged")
        validated = overwrite(self.judge(rows), scratch_dir)
        passed = overwrite(get_passed_rows(validated.rows), f"{path}/passed")
        metrics = quality_metrics(self.rule_names)
        rejected = overwrite(
            get_rejected_rows(validated.rows), f"{path}/rejected", metrics
        )
        counts = {"input_rows": validated.row_count, "output_rows": passed.row_count}
        return QualityReport.from_metrics(
            self.dataset, self.rule_names, rejected.metrics | counts
        )

    def report(self, rows: DataFrame) -> QualityReport:
        """Count rule failures without retaining any rows, so that only counts are shuffled."""
        totals = self._per_key(self._ordered(rows)).agg(*self._totals()).first()
        return QualityReport.from_metrics(self.dataset, self.rule_names, totals)

    def _ordered(self, rows: DataFrame) -> DataFrame:
        require_columns(rows, self.required, self.dataset)
        return with_arrival_order(rows, self.order)

    def _per_key(self, rows: DataFrame) -> DataFrame:
        """Return each key's failure counts and its first row, the only one that can pass."""
        non_key_struct = F.struct(
            *(quoted(name) for name in rows.columns if name not in self.key)
        )
        return (
            self.convert(rows)
            .groupBy(*self.key)
            .agg(
                F.min_by(non_key_struct, self.order).alias("_first"),
                F.min_by(self.passes_row_rules(), self.order).alias("_first_passes"),
                F.count("*").alias("_rows"),
                (F.count("*") - 1).alias(self.duplicate_rule),
                *(
                    F.count_if(fails(rule)).alias(name)
                    for name, rule in self.row_rules().items()
                ),
            )
        )

    def _totals(self) -> list[Column]:
        return [
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("input_rows"),
            F.count_if("_first_passes").alias("output_rows"),
            F.array(*map(F.sum, self.rule_names)).alias("failures"),
        ]


def get_passed_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed every rule, with their converted values."""
    return validated_df.where(has_passed()).drop("received", "failed_rules")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed any rule, with their raw values and ``failed_rules``."""
    return validated_df.where(~has_passed()).select("received.*", "failed_rules")


def _reading_conversions(rows: DataFrame) -> dict[str, Column]:
    string_cols = [name for name, data_type in rows.dtypes if data_type == "string"]
    return {
        **{name: missing_to_null(quoted(name)) for name in string_cols},
        "timestamp": parse_timestamp("timestamp"),
        "level_m": parse_number("level_m"),
        "flow_lps": parse_number("flow_lps"),
    }


@cache
def _reading_rules() -> Rules:
    return {
        "missing_site_id": F.col("site_id").isNull(),
        "invalid_timestamp": F.col("timestamp").isNull(),
        "invalid_level": F.col("level_m") < 0,
        "invalid_flow": F.col("flow_lps") < 0,
        "invalid_pump_status": ~F.col("pump_status").isin(*PUMP_STATUSES),
    }


def _station_conversions(rows: DataFrame) -> dict[str, Column]:
    conversions = {name: parse_number(name) for name in ("latitude", "longitude")}
    if ("latest_reading", "double") in rows.dtypes:
        conversions["latest_reading"] = F.nanvl("latest_reading", F.lit(None))
    return conversions


@cache
def _station_rules() -> Rules:
    return {
        "missing_station_id": F.col("station_id").isNull(),
        "missing_station_name": F.col("station_name").isNull(),
        "invalid_latitude": ~valid_latitude(F.col("latitude")),
        "invalid_longitude": ~valid_longitude(F.col("longitude")),
    }


READINGS_GATE = QualityGate(
    dataset="readings",
    required=GATE_REQUIRED_COLUMNS,
    conversions=_reading_conversions,
    row_rules=_reading_rules,
    duplicate_rule="duplicate_reading",
    key=READING_KEY,
    order="seq",
)

STATIONS_GATE = QualityGate(
    dataset="stations",
    required=("station_id", "station_name", "latitude", "longitude"),
    conversions=_station_conversions,
    row_rules=_station_rules,
    duplicate_rule="duplicate_station",
    key=("station_id",),
    order="record_id",
)


def run_quality_gates(
    spark: SparkSession,
    readings_path: str,
    stations_path: str | None = None,
    output_path: str | None = None,
    readings_format: str = "csv",
) -> list[QualityReport]:
    """Check all inputs for required columns, then run the readings and stations quality gates.

    If ``output_path`` is set, each dataset's rows are written to ``<dataset>/passed`` and
    ``<dataset>/rejected`` under it. Otherwise they are only counted.
    """
    if readings_format == "csv":
        readings_df = read_feed(spark, readings_path)
    else:
        readings_df = read_dataset(spark, readings_path, readings_format)
    inputs = [(READINGS_GATE, readings_df)]
    if stations_path:
        inputs.append((STATIONS_GATE, read_parquet(spark, stations_path)))
    for gate, df in inputs:
        require_columns(df, gate.required, gate.dataset)
    if output_path:
        return [gate.split(df, f"{output_path}/{gate.dataset}") for gate, df in inputs]
    return [gate.report(df) for gate, df in inputs]


def build_summary_table(spark: SparkSession, reports: list[QualityReport]) -> DataFrame:
    """Return the input, output and removed row counts for each dataset."""
    rows = [(r.dataset, r.input_rows, r.output_rows, r.removed_rows) for r in reports]
    schema = (
        "dataset string, input_rows bigint, output_rows bigint, removed_rows bigint"
    )
    return create_literal_table(spark, schema, rows)


def build_failures_table(
    spark: SparkSession, reports: list[QualityReport]
) -> DataFrame:
    """Return the failed row count for each rule with at least one failure."""
    rows = [
        (r.dataset, name, count) for r in reports for name, count in r.failures.items()
    ]
    return create_literal_table(
        spark, "dataset string, rule_name string, failed_rows bigint", rows
    )
