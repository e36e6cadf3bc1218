"""Exact geospatial proximity searches that avoid all-pairs comparisons in dense clusters.

Points are indexed in an Earth-centred 3D grid. A search compares each probe (query point) with the
bounding boxes of nearby cells and prunes those that cannot affect the result. Sparse cells become
leaves, whose points are compared directly; dense cells are split into 4 x 4 x 4 child cells and
searched in turn. Sparse data needs one level, and each further level quadruples the resolution.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from penstock.functions.geo import earth_centred_km, great_circle_km
from penstock.operators.components import connected_components
from penstock.operators.dedupe import first_per_key
from penstock.sources.files import scratch_path
from penstock.sources.tables import materialise, overwrite

_AXES = ("x", "y", "z")

# The side of a top-level cell, as a fraction of the search radius. Below 1/sqrt(3), any two points
# in a cell are within the radius; above 1/2, a search overlaps at most 2 x 2 x 2 parent cells.
_CELL_SIDE_RATIO = 0.57
_BITS_PER_LEVEL = 2
# At this depth a 10 km search has sub-millimetre cells, which are always treated as leaves.
_DEEPEST_LEVEL = 12
_POINTS_PER_OPEN_CELL = 64
# Allows for rounding error in the Cartesian coordinates, so that pruning never drops a tie.
_TOLERANCE_KM = 1e-9


@dataclass(frozen=True)
class _SpatialGrid:
    radius_km: float

    def _index(self, coordinate: Column, level: int) -> Column:
        min_side_km = (
            self.radius_km * _CELL_SIDE_RATIO / 2 ** (_BITS_PER_LEVEL * _DEEPEST_LEVEL)
        )
        shift_bits = _BITS_PER_LEVEL * (_DEEPEST_LEVEL - level)
        return F.shiftright(F.floor(coordinate / min_side_km), shift_bits)

    def cell(self, level: int) -> Column:
        """Return a point's cell index at ``level``. Level 0 is the top; -1 holds its parents."""
        return F.struct(
            *(self._index(F.col(axis), level).alias(axis) for axis in _AXES)
        )

    def parents_in_reach(self, points: DataFrame) -> DataFrame:
        """Pair each point, as a ``probe``, with every parent cell its search radius may overlap."""
        radius = self.radius_km + _TOLERANCE_KM
        probes = points.select(F.struct("*").alias("probe"))
        for axis in _AXES:
            centre = F.col("probe")[axis]
            indices = F.sequence(
                self._index(centre - radius, -1), self._index(centre + radius, -1)
            )
            probes = probes.withColumn(axis, F.explode(indices))
        return probes.select("probe", F.struct(*_AXES).alias("parent"))

    def boxes(self, targets: DataFrame, level: int) -> DataFrame:
        """Return the count and bounding box of the targets in each non-empty cell."""
        cells = {
            "home": self.cell(0),
            "parent": self.cell(level - 1),
            "cell": self.cell(level),
        }
        return targets.groupBy(*(cell.alias(name) for name, cell in cells.items())).agg(
            F.count("*").alias("points"),
            F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
            F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        )

    def search(
        self,
        probes: DataFrame,
        targets: DataFrame,
        prune: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return (``probe``, ``target``) pairs within the radius, skipping pruned cells.

        ``prune`` filters (probe, cell) rows using ``nearest`` and ``farthest``, the lower and upper
        bounds on the distance from the probe to the cell's points.
        """
        frontier = self.parents_in_reach(probes)
        candidates = []
        for level in range(_DEEPEST_LEVEL + 1):
            cells_in_range = (
                frontier.join(self.boxes(targets, level), "parent")
                .withColumns(_distance_bounds())
                .where(F.col("nearest") <= self.radius_km + _TOLERANCE_KM)
            )
            is_full = (F.col("points") > _POINTS_PER_OPEN_CELL) & F.lit(
                level < _DEEPEST_LEVEL
            )
            pruned = overwrite(
                prune(cells_in_range).select("probe", "cell", is_full.alias("is_full")),
                scratch_path(probes.sparkSession, "nearby-cells"),
                {"full_cells": F.count_if("is_full")},
            )
            members = targets.select(
                self.cell(level).alias("cell"), F.struct("*").alias("target")
            )
            candidates.append(
                pruned.rows.where(~F.col("is_full")).join(members, "cell")
            )
            if not pruned.metrics["full_cells"]:
                break
            frontier = pruned.rows.where("is_full").select(
                "probe", F.col("cell").alias("parent")
            )

        probe, target = F.col("probe"), F.col("target")
        dist = great_circle_km(
            probe.latitude, probe.longitude, target.latitude, target.longitude
        )
        pairs = reduce(DataFrame.union, candidates).select(
            probe, target, dist.alias("distance_km")
        )
        return pairs.where(F.col("distance_km") <= self.radius_km)


def _distance_bounds() -> dict[str, Column]:
    below = [F.col("low")[axis] - F.col("probe")[axis] for axis in _AXES]
    above = [F.col("probe")[axis] - F.col("high")[axis] for axis in _AXES]
    return {
        "nearest": F.sqrt(
            sum(F.greatest(b, a, F.lit(0.0)) ** 2 for b, a in zip(below, above))
        ),
        "farthest": F.sqrt(sum(F.least(b, a) ** 2 for b, a in zip(below, above))),
    }


def _placed(points: DataFrame) -> DataFrame:
    return points.withColumns(earth_centred_km(F.col("latitude"), F.col("longitude")))


def find_nearest_within_radius(
    probes: DataFrame,
    probe_id: str,
    targets: DataFrame,
    target_id: str,
    radius_km: float,
) -> DataFrame:
    """Return each probe's nearest target within the radius, breaking ties by smallest id.

    Unmatched probes are omitted. Both inputs need a unique id and valid ``latitude`` and
    ``longitude``.
    """

    def prune_by_distance(cells: DataFrame) -> DataFrame:
        upper_bound = F.min("farthest").over(
            Window.partitionBy(F.col("probe")[probe_id])
        )
        bounded = cells.withColumn("assured", upper_bound)
        return bounded.where(F.col("nearest") <= F.col("assured") + _TOLERANCE_KM)

    locations = targets.groupBy("latitude", "longitude").agg(
        F.min(target_id).alias(target_id)
    )
    pairs = _SpatialGrid(radius_km).search(
        _placed(probes.select(probe_id, "latitude", "longitude")),
        materialise(_placed(locations), "targets"),
        prune_by_distance,
    )
    distances = pairs.select(f"probe.{probe_id}", f"target.{target_id}", "distance_km")
    return first_per_key(distances, [probe_id], F.struct("distance_km", target_id))


def group_by_proximity(points: DataFrame, point_id: str, radius_km: float) -> DataFrame:
    """Cluster points by single linkage, connecting those at most ``radius_km`` apart.

    Label each point with its group's smallest id and size. All points in a top-level cell are
    connected, so the graph uses cells as nodes, and one pair within the radius connects two cells.
    """
    grid = _SpatialGrid(radius_km)
    indexed_points = materialise(
        _placed(points.select(point_id, "latitude", "longitude")).withColumn(
            "node", grid.cell(0)
        ),
        "points",
    )

    def prune_redundant_edges(cells: DataFrame) -> DataFrame:
        edge_key = ["origin", "home"]
        candidates = cells.withColumn("origin", F.col("probe.node")).where(
            "origin < home"
        )
        all_within_radius = F.col("farthest") <= radius_km - _TOLERANCE_KM
        confirmed_edges = first_per_key(
            candidates.where(all_within_radius), edge_key, "farthest"
        )
        return candidates.join(confirmed_edges, edge_key, "left_anti").unionByName(
            confirmed_edges
        )

    locations = indexed_points.drop(point_id).distinct()
    edges = grid.search(locations, locations, prune_redundant_edges)
    components = connected_components(edges, F.col("probe.node"), F.col("target.node"))

    nodes = (
        indexed_points.groupBy("node")
        .agg(F.min(point_id).alias("smallest"), F.count("*").alias("size"))
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    groups = nodes.groupBy("component").agg(
        F.min("smallest").alias("group_id"), F.sum("size").alias("group_size")
    )
    labelled = indexed_points.join(nodes.join(groups, "component"), "node")
    return labelled.select(point_id, "group_id", "group_size")
