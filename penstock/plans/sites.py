"""Site register: current site attributes and their SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penstock.operators.timeline import Timeline, min_aggregate, total
from penstock.sources.restartable import SnapshotTable

SITE_ATTRIBUTE_COLUMNS = ("site_name", "operating_area", "latitude", "longitude")

_ENTRY_COLUMNS = ("entry_id", "site_id", *SITE_ATTRIBUTE_COLUMNS, "updated_at")
_HISTORY_SCHEMA = """
    entry_id bigint, site_id string, site_name string, operating_area string,
    latitude double, longitude double, updated_at timestamp, version_no int, valid_to timestamp
"""


def get_current_sites(register_df: DataFrame) -> DataFrame:
    """Return the attributes from each site's latest register entry."""
    latest_attributes = F.max_by(
        F.struct(*SITE_ATTRIBUTE_COLUMNS), F.struct("updated_at", "entry_id")
    )
    return (
        register_df.groupBy("site_id")
        .agg(latest_attributes.alias("entry"))
        .select("site_id", "entry.*")
    )


def _assign_versions(entries: DataFrame) -> DataFrame:
    """Assign ``version_no`` and ``valid_to`` to the entries that change a site's attributes.

    Entries are first deduplicated by site and ``updated_at``, keeping the highest ``entry_id``.
    """
    prepared_df = entries.withColumns(
        {
            "details": F.struct(*SITE_ATTRIBUTE_COLUMNS),
            "_age": F.bitwise_not("entry_id"),
        }
    )
    has_changed = F.col("changes")
    timeline = (
        Timeline.of(prepared_df, "site_id", "updated_at")
        .link(["details"], keep_lowest="_age")
        .with_columns(changes=~F.col("details").eqNullSafe(F.col("previous_details")))
        .running(
            before={"earlier_versions": total(has_changed.cast("int"))},
            after={
                "next_change": min_aggregate(F.when(has_changed, F.col("updated_at")))
            },
        )
    )
    version_no = F.coalesce("earlier_versions", F.lit(0)) + 1
    return timeline.rows.select(
        *_ENTRY_COLUMNS,
        F.when(has_changed, version_no.cast("int")).alias("version_no"),
        F.when(has_changed, F.col("next_change")).alias("valid_to"),
    )


class SiteHistory:
    """A Type 2 slowly changing dimension over register entries, which may arrive out of order.

    No-op entries are stored too. If a late-arriving entry falls just before one, the former
    no-op reverts the site to its earlier values and starts a new version.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(spark, path, _HISTORY_SCHEMA)

    def merge(self, entries: DataFrame) -> None:
        """Merge register entries, closing, splitting and adding versions for the affected sites."""
        snapshot = self._table.latest()
        affected_sites = entries.select("site_id").distinct()
        existing_df = snapshot.rows.join(affected_sites, "site_id", "left_semi").select(
            *_ENTRY_COLUMNS
        )
        updated_df = _assign_versions(
            existing_df.unionByName(entries.select(*_ENTRY_COLUMNS))
        )
        unchanged_df = snapshot.rows.join(affected_sites, "site_id", "left_anti")
        self._table.write(updated_df.unionByName(unchanged_df), snapshot.version + 1)

    def read(self) -> DataFrame:
        """Return one row per site and version."""
        versions = self._table.latest().rows.where(F.col("version_no").isNotNull())
        return versions.select(
            "site_id",
            "version_no",
            *SITE_ATTRIBUTE_COLUMNS,
            F.col("updated_at").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
