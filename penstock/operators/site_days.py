"""Joins against a (site, day) lookup that avoid shuffling the large side."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penstock.operators import layout
from penstock.sources.files import scratch_path
from penstock.sources.tables import overwrite

# Map lookups in Spark are linear scans, so each map covers at most 256 days.
_BLOCK_BITS = 8
# About this many map entries use as much memory as one broadcast row.
_ENTRIES_PER_ROW = 4


def _day_block(day: Column) -> Column:
    return F.shiftright(F.unix_date(day), _BLOCK_BITS)


@dataclass(frozen=True)
class SiteDays:
    """A lookup table with one small, non-null value per distinct (site, day) key.

    A lookup with too many rows to broadcast is packed into per-site maps. Joins only shuffle if
    the packed form is also too large to broadcast.
    """

    side: DataFrame
    is_packed: bool

    @classmethod
    def of(cls, df: DataFrame, row_count: int, day: Column, value: Column) -> SiteDays:
        """Build a reusable lookup from a DataFrame with one row per site and day."""
        lookup = df.select(
            F.col("site_id").alias("_site"), day.alias("_day"), value.alias("_fact")
        )
        broadcast_limit = layout.MAX_BROADCAST_ROWS
        if broadcast_limit < row_count <= broadcast_limit * _ENTRIES_PER_ROW:
            day_map = F.map_from_entries(
                F.collect_list(F.struct("_day", "_fact"))
            ).alias("_facts")
            maps = lookup.groupBy(
                "_site", _day_block(F.col("_day")).alias("_block")
            ).agg(day_map)
            packed = overwrite(maps, scratch_path(df.sparkSession, "site-days"))
            if packed.row_count <= broadcast_limit:
                return cls(F.broadcast(packed.rows), is_packed=True)
        return cls(layout.with_join_hint(lookup, row_count), is_packed=False)

    def fact(self, day: Column) -> Column:
        """Return a row's lookup value, for use in a join condition or after an inner join."""
        return F.try_element_at("_facts", day) if self.is_packed else F.col("_fact")

    def join(
        self, df: DataFrame, day: Column, how: str, cond: Column | bool = True
    ) -> DataFrame:
        """Join ``df`` to the lookup on site, day and an optional extra condition."""
        if self.is_packed:
            day_matches = (F.col("_block") == _day_block(day)) & self.fact(
                day
            ).isNotNull()
        else:
            day_matches = F.col("_day") == day
        return df.join(
            self.side, (F.col("site_id") == F.col("_site")) & day_matches & cond, how
        )
