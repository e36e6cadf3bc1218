"""Named row-level data quality rules.

A rule is a condition that is true when a row *fails*. A null result also counts as a failure,
so a missing value can never silently pass a comparison.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penstock.functions.parsing import empty_to_null, parse_number, quoted
from penstock.operators.layout import with_join_hint

log = logging.getLogger(__name__)

Rules = Mapping[str, Column]


@dataclass(frozen=True)
class QualityReport:
    """Validation results for a rule set. A row is counted once for each rule that it fails."""

    dataset: str
    input_rows: int
    output_rows: int
    failures: Mapping[str, int]

    @property
    def removed_rows(self) -> int:
        """The number of rows that fail at least one rule."""
        return self.input_rows - self.output_rows

    @classmethod
    def from_metrics(
        cls, dataset: str, names: Sequence[str], metrics: Mapping
    ) -> QualityReport:
        """Build and log the report from the values of ``quality_metrics``."""
        failures = {
            name: count for name, count in zip(names, metrics["failures"]) if count
        }
        report = cls(dataset, metrics["input_rows"], metrics["output_rows"], failures)
        for name, count in failures.items():
            log.warning("%s: %d rows fail %s", dataset, count, name)
        log.info(
            "%s: %d rows pass, %d removed",
            dataset,
            report.output_rows,
            report.removed_rows,
        )
        return report


def fails(rule: Column) -> Column:
    """Return the rule's failure condition, treating null as a failure."""
    return F.coalesce(rule, F.lit(True))


def failed_rules(rules: Rules) -> Column:
    """Return the names of the rules that a row fails, in definition order."""
    names = F.array(*(F.when(fails(rule), name) for name, rule in rules.items()))
    return F.array_except(
        names.cast("array<string>"), F.array(F.lit(None).cast("string"))
    )


def has_passed() -> Column:
    """Return a condition that is true where the ``failed_rules`` column is empty."""
    return F.size("failed_rules") == 0


def apply_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``failed_rules`` and ``passed`` to every row."""
    return df.withColumn("failed_rules", failed_rules(rules)).withColumn(
        "passed", has_passed()
    )


def quality_metrics(names: Sequence[str]) -> dict[str, Column]:
    """Return the aggregates over ``failed_rules`` needed to build a ``QualityReport``."""
    failure_counts = [
        F.count_if(F.array_contains("failed_rules", name)) for name in names
    ]
    return {
        "input_rows": F.count("*"),
        "output_rows": F.count_if(has_passed()),
        "failures": F.array(*failure_counts).cast("array<bigint>"),
    }


def _failure_conditions_by_kind() -> dict[str, Column]:
    """Map each ``check_kind`` to its failure condition for a ``text`` value joined to a rule."""
    low, high = (F.nanvl(bound, F.lit(None)) for bound in ("min_value", "max_value"))
    number = parse_number("text")
    return {
        "required": empty_to_null("text").isNull(),
        "range": number.isNull()
        | F.coalesce((number < low) | (number > high), F.lit(False)),
        "one_of": fails(~F.array_contains("allowed_values", F.col("text"))),
    }


def apply_configured_rules(
    df: DataFrame, rule_config: DataFrame, row_id: str, columns: Sequence[str]
) -> DataFrame:
    """Apply a rule table, returning ``passed`` and sorted ``failed_rules`` per unique ``row_id``.

    The rules are joined to the unpivoted input as data, so there can be any number of them. Rules
    of an unknown kind, or for a column outside ``columns``, are ignored.
    """
    checks = _failure_conditions_by_kind()
    is_applicable = F.col("check_kind").isin(*checks) & F.col("target_column").isin(
        *columns
    )
    rules = rule_config.where(is_applicable)
    size = rules.agg(
        F.count("*") + F.sum(F.zeroifnull(F.array_size("allowed_values")))
    ).first()[0]
    string_df = df.select(
        row_id, *(F.col(quoted(name)).cast("string") for name in columns)
    )
    unpivoted = string_df.unpivot(row_id, None, "field", "text")
    is_failed = F.coalesce(
        *(F.when(F.col("check_kind") == k, rule) for k, rule in checks.items())
    )
    join_condition = (F.col("field") == F.col("target_column")) & is_failed
    failures = unpivoted.join(with_join_hint(rules, size or 0), join_condition, "left")
    # Always keep the first field, so that rows with no failures still appear in the output.
    failures = failures.where(
        F.col("rule_name").isNotNull() | (F.col("field") == columns[0])
    )
    failed_rule_names = F.sort_array(F.collect_set("rule_name")).alias("failed_rules")
    results = failures.groupBy(row_id).agg(failed_rule_names)
    return results.select(row_id, has_passed().alias("passed"), "failed_rules")


def log_failures(results: DataFrame, dataset: str) -> None:
    """Log the failure count of each failed rule, fetching one partition of counts at a time."""
    counts = (
        results.select(F.explode("failed_rules").alias("rule")).groupBy("rule").count()
    )
    for name, count in counts.toLocalIterator():
        log.warning("%s: %d rows fail %s", dataset, count, name)
