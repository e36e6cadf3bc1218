"""Restart-safe writes to plain Parquet tables, using staged partitions or versioned snapshots.

Both approaches assume a single writer.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from penstock.sources.files import (
    exists,
    move,
    list_partition_dirs,
    read_state_file,
    write_state_file,
)
from penstock.sources.tables import overwrite, create_literal_table

BUCKET_COLUMN = "site_bucket"


class StagedPartitions(NamedTuple):
    """Replacement partitions that have been staged but not yet committed."""

    rows: DataFrame
    folders: set[str]
    emptied_folders: set[str]


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by day and optionally by site bucket, updated by replacing partitions.

    New partitions are written once to the table's ``_staging`` directory and marked as pending.
    They are then renamed into place, a step that can resume after a restart. Replaced partitions
    are moved to ``_replaced`` for the owner to inspect or expire; there is no automatic cleanup.
    """

    spark: SparkSession
    path: str
    schema: str
    day_column: str
    site_buckets: int | None = None

    @property
    def _partition_columns(self) -> dict[str, str]:
        return {self.day_column: "date"} | (
            {BUCKET_COLUMN: "int"} if self.site_buckets else {}
        )

    @property
    def _full_schema(self) -> str:
        return ", ".join([self.schema, *map(" ".join, self._partition_columns.items())])

    def placed(self, rows: DataFrame, day: Column) -> DataFrame:
        """Add the partition columns."""
        rows = rows.withColumn(self.day_column, day)
        if self.site_buckets:
            rows = rows.withColumn(
                BUCKET_COLUMN, F.pmod(F.hash("site_id"), F.lit(self.site_buckets))
            )
        return rows

    def folder(self) -> Column:
        """Build each row's relative partition path from its partition columns."""
        segments = (
            F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
            for name in self._partition_columns
        )
        return F.concat_ws("/", *segments)

    def day_folder(self, day: date | str) -> str:
        """Return a day's partition path, relative to the table root."""
        return f"{self.day_column}={day}"

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given days without listing other partitions."""
        return self._scan(
            self.path, [""] if days is None else map(self.day_folder, days)
        )

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given partitions, ignoring any that do not exist."""
        day_dirs = {partition_dir.partition("/")[0] for partition_dir in folders}
        return self._scan(self.path, day_dirs).where(
            self.folder().isin(sorted(folders))
        )

    def replaced_by(self, change: str) -> DataFrame:
        """Read the previous contents of the partitions replaced by a committed change."""
        return self._scan(self._own_path("_replaced", change), [""])

    def last_change(self) -> str | None:
        """Return the name of the last rebuild or commit, completing it if it was interrupted."""
        manifest = read_state_file(self.spark, self._pending_path)
        if manifest is None:
            return None
        if manifest["site_buckets"] != self.site_buckets:
            raise ValueError(
                f"{self.path} was built with {manifest['site_buckets']} site buckets"
            )
        if self.folders_changed_by(manifest["change"]) is None:
            self._publish(manifest)
        return manifest["change"]

    def has_finished(self, change: str) -> bool:
        """Return whether a change is committed, after completing any interrupted commit."""
        self.last_change()
        return self.folders_changed_by(change) is not None

    def folders_changed_by(self, change: str) -> list[str] | None:
        """Return the partitions a change wrote or emptied, or None if it is not committed."""
        commit_record = read_state_file(self.spark, self._record_path(change))
        return None if commit_record is None else commit_record["folders"]

    def record(self, change: str, folders: Collection[str]) -> None:
        """Record a change as committed."""
        write_state_file(
            self.spark, self._record_path(change), {"folders": sorted(folders)}
        )

    def write_day(self, day: date | str, rows: DataFrame) -> None:
        """Overwrite one day of an unbucketed table. ``rows`` must not depend on this table."""
        partition_path = f"{self.path}/{self.day_folder(day)}"
        rows.drop(self.day_column).write.mode("overwrite").parquet(partition_path)

    def rebuild(self, change: str, rows: DataFrame) -> None:
        """Overwrite the table and commit log without staging. ``rows`` needs partition columns."""
        written_partitions = self._write(rows, self.path)
        self.commit(change, StagedPartitions(rows, written_partitions, set()))

    def stage(
        self, change: str, rows: DataFrame, folders: Collection[str]
    ) -> StagedPartitions:
        """Stage the full new contents of the given partitions. ``rows`` needs partition columns."""
        staging_path = self._own_path("_staging", change)
        written_partitions = self._write(rows, staging_path)
        return StagedPartitions(
            self._scan(staging_path, [""]),
            set(folders),
            set(folders) - written_partitions,
        )

    def commit(self, change: str, staged: StagedPartitions) -> None:
        """Move the staged partitions into place and record the change as committed."""
        manifest = {
            "change": change,
            "site_buckets": self.site_buckets,
            "folders": sorted(staged.folders),
            "emptied_folders": sorted(staged.emptied_folders),
        }
        write_state_file(self.spark, self._pending_path, manifest)
        self._publish(manifest)

    def _scan(self, root: str, folders: Iterable[str]) -> DataFrame:
        paths = [
            path for name in folders if exists(self.spark, path := f"{root}/{name}")
        ]
        if not paths:
            return create_literal_table(self.spark, self._full_schema)
        return (
            self.spark.read.schema(self._full_schema)
            .option("basePath", root)
            .parquet(*paths)
        )

    def _write(self, rows: DataFrame, root: str) -> set[str]:
        fields = StructType.fromDDL(self._full_schema)
        typed_df = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in fields)
        )
        partition_columns = list(self._partition_columns)
        overwrite(typed_df, root, partition_by=partition_columns)
        return list_partition_dirs(self.spark, root, partition_columns)

    def _publish(self, manifest: dict) -> None:
        change = manifest["change"]
        emptied_partitions = set(manifest["emptied_folders"])
        for partition in manifest["folders"]:
            live_path = f"{self.path}/{partition}"
            staged_path = f"{self._own_path('_staging', change)}/{partition}"
            is_staged = exists(self.spark, staged_path)
            if (is_staged or partition in emptied_partitions) and exists(
                self.spark, live_path
            ):
                move(
                    self.spark,
                    live_path,
                    f"{self._own_path('_replaced', change)}/{partition}",
                )
            if is_staged:
                move(self.spark, staged_path, live_path)
        self.record(change, manifest["folders"])

    def _own_path(self, subdir: str, change: str) -> str:
        return f"{self.path}/{subdir}/change-{quote(change, safe='')}"

    @property
    def _pending_path(self) -> str:
        return f"{self.path}/_changes/pending.json"

    def _record_path(self, change: str) -> str:
        return f"{self._own_path('_changes', change)}.json"


class Snapshot(NamedTuple):
    """One version of a table and its metadata."""

    version: int
    rows: DataFrame
    facts: dict


@dataclass(frozen=True)
class SnapshotTable:
    """A table stored as full snapshots, each written alongside the previous version.

    Versions rotate through a fixed number of directories. A version is committed by its metadata
    file, which is written last, so an interrupted write leaves the previous version current.
    """

    spark: SparkSession
    path: str
    schema: str
    kept_versions: int = 3

    def latest(self, before: int | None = None) -> Snapshot:
        """Return the latest snapshot (below version ``before``, if given), or an empty one."""
        slots = range(self.kept_versions)
        manifests = filter(
            None, (read_state_file(self.spark, self._note_path(slot)) for slot in slots)
        )
        candidates = [
            manifest
            for manifest in manifests
            if before is None or manifest["version"] < before
        ]
        if not candidates:
            return Snapshot(-1, create_literal_table(self.spark, self.schema), {})
        manifest = max(candidates, key=lambda candidate: candidate["version"])
        df = self.spark.read.schema(self.schema).parquet(
            self._folder(manifest["version"])
        )
        return Snapshot(manifest["version"], df, manifest["facts"])

    def write(self, rows: DataFrame, version: int, **facts: object) -> None:
        """Write a snapshot, overwriting any existing snapshot with the same version."""
        rows.write.mode("overwrite").parquet(self._folder(version))
        write_state_file(
            self.spark, self._note_path(version), {"version": version, "facts": facts}
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/slot-{version % self.kept_versions}"

    def _note_path(self, version: int) -> str:
        return f"{self._folder(version)}/_version.json"
