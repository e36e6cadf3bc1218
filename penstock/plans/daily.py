"""Daily pipeline that applies loads and rollbacks across all three layers."""

from __future__ import annotations

from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from penstock.plans.bronze import BronzeTable
from penstock.plans.corrections import rollback_load, get_rollback_name
from penstock.plans.deliveries import iter_daily_batches
from penstock.plans.incremental import SITE_BUCKETS, HourlyRiskTable, SilverTable
from penstock.plans.silver import DEFAULT_THRESHOLDS, Limits
from penstock.session import configure


class DailyPipeline:
    """Maintains the Bronze, Silver and hourly risk tables under one root directory.

    Each layer tracks its own committed changes, so retrying an interrupted call resumes at the
    layer where it stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Limits = DEFAULT_THRESHOLDS,
        site_buckets: int = SITE_BUCKETS,
    ) -> None:
        self.path = path
        self.bronze = BronzeTable(configure(spark), f"{path}/bronze")
        self.silver = SilverTable(spark, f"{path}/silver", thresholds, site_buckets)
        self.hourly_risk = HourlyRiskTable(self.silver, f"{path}/hourly_risk")

    def load(self, day: date, messages_df: DataFrame) -> None:
        """Load a complete day of messages, which must have audit columns, into all layers."""
        self.bronze.append(day, messages_df)
        self.hourly_risk.apply_delivery(f"load-{day}", self.bronze.table.read([day]))

    def catch_up(self, messages_df: DataFrame, today: date) -> None:
        """Load any missing days before ``today``. Today is skipped as it is still incomplete."""
        for day, batch_df in iter_daily_batches(messages_df, "received_at"):
            if day < today:
                self.load(day, batch_df)

    def withdraw(self, source_system: str, day: date) -> DataFrame:
        """Roll back a source system's daily load in all layers and return the affected readings."""
        change_name = get_rollback_name(source_system, day)
        audit_path = f"{self.path}/audit/{quote(change_name, safe='')}"
        effects_df = rollback_load(
            self.bronze, self.silver, source_system, day, audit_path
        )
        self.hourly_risk.rescore(change_name, effects_df)
        return effects_df
