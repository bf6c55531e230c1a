"""Exact k-nearest-neighbour join for low-dimensional data.

Candidates are indexed in a grid whose dense cells are recursively subdivided until every leaf holds
a few dozen rows. The search has two passes. The first scans one leaf near the query point, whose
k-th smallest distance is a radius guaranteed to contain all neighbours. The second scans every leaf
that intersects that radius. Both traverse the index with equi-joins, so the cost per point depends
on local density rather than table size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.functions.measures import RANKING_DECIMALS, round_for_ranking
from atrium.functions.names import quoted
from atrium.operators.ordering import top_k
from atrium.operators.relational import (
    drop_null_rows,
    lookup_join,
    hash_repartition,
    union_all,
)
from atrium.sources.workspace import materialize, scratch_scope

# Approximate maximum number of child cells per dense cell.
_MAX_CELL_SPLITS = 64

# Distances that differ by more than this cannot tie after rounding.
_DISTANCE_TOLERANCE = 2 * 10.0**-RANKING_DECIMALS


def nearest_neighbours(
    points: DataFrame,
    candidates: DataFrame,
    id_column: str,
    features: Sequence[str],
    k: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Find up to ``k`` nearest candidates per point, with equal ``keys`` and a different id.

    Returns the id, a 1-based ``rank_no``, the ``neighbour`` id and the Euclidean ``distance``.
    Distances are compared at nine decimals, with ties broken by the smaller id. Ids must be unique
    on each side. Rows with a null id or key, or a non-finite feature, are ignored.
    The search runs eagerly.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    axes = [f"x{i}" for i in range(len(features))]
    location_keys = ["group", *axes]

    def to_coordinates(df: DataFrame, id_alias: str) -> DataFrame:
        coordinates = (F.col(quoted(feature)).cast("double") for feature in features)
        projected = drop_null_rows(df, id_column, *keys).select(
            quoted(id_column), F.struct(F.lit(0), *map(quoted, keys)), *coordinates
        )
        is_finite = " AND ".join(f"abs({axis}) < double('inf')" for axis in axes)
        return projected.toDF(id_alias, *location_keys).where(is_finite)

    # Points at the same location share one search, which fetches k + 1 to allow for self-matches.
    # For the same reason, at most k + 1 candidates per location can ever be selected.
    with scratch_scope(points.sparkSession) as retain:
        queries = materialize(to_coordinates(points, "id"))
        eligible = top_k(
            to_coordinates(candidates, "neighbour"), location_keys, ["neighbour"], k + 1
        )
        index = _GridIndex(materialize(eligible.drop("rank_no")), axes, k + 1)
        matches = index.search(
            hash_repartition(queries.select(location_keys).distinct(), *location_keys)
        )
        neighbours = lookup_join(queries, matches, location_keys, "inner").where(
            "neighbour <> id"
        )
        nearest = top_k(
            neighbours, ["id"], [round_for_ranking("distance"), "neighbour"], k
        )
        output_columns = (
            F.col("id").alias(id_column),
            "rank_no",
            "neighbour",
            "distance",
        )
        return retain(nearest.select(*output_columns))


class _GridIndex:
    """Hierarchical grid index of candidates by leaf, with cell counts and bounding boxes per depth.

    A cell is identified by its path from the root cell of its group.
    """

    def __init__(self, candidates: DataFrame, axes: Sequence[str], k: int):
        self._axes, self._k = axes, k
        self._place = ["group", *axes]
        self._depths: list[DataFrame] = []
        leaves = []
        remaining = candidates.withColumn("cell", F.lit(""))
        while True:
            self._depths.append(cells := materialize(self._cells(remaining)))
            with_stats = lookup_join(remaining, cells, ["group", "cell"])
            leaves.append(with_stats.where("n_cuts < 2").select(remaining.columns))
            if cells.where("n_cuts >= 2").isEmpty():
                break
            bin_exprs = (
                f"floor(try_divide({x} - low_{x}, high_{x} - low_{x}) * n_cuts)"
                for x in axes
            )
            child_indices = ", ".join(
                f"least({bin_expr}, n_cuts - 1)" for bin_expr in bin_exprs
            )
            subdivided = with_stats.where("n_cuts >= 2").withColumn(
                "cell", F.expr(f"cell || '/' || concat_ws('.', {child_indices})")
            )
            remaining = materialize(subdivided.select(remaining.columns))
        self._candidates = union_all(leaves).withColumnsRenamed(
            {x: f"at_{x}" for x in axes}
        )

    def search(self, locations: DataFrame) -> DataFrame:
        """Return the ``k`` nearest candidates for each distinct location."""
        first_pass = self._nearest(
            self._near_leaf(locations).withColumn("radius", F.lit(math.inf))
        )
        radii = first_pass.groupBy(self._place).agg(
            (F.max("distance") + _DISTANCE_TOLERANCE).alias("radius")
        )
        return self._nearest(
            self._leaves_in_reach(hash_repartition(materialize(radii), *self._place))
        )

    def _cells(self, candidates: DataFrame) -> DataFrame:
        """Compute cell stats. ``n_cuts`` (bins per axis) leaves some child at least ``k`` rows."""
        lower_bounds = (F.min(x).alias(f"low_{x}") for x in self._axes)
        upper_bounds = (F.max(x).alias(f"high_{x}") for x in self._axes)
        exponent = 1 / len(self._axes)
        max_bins = max(int(_MAX_CELL_SPLITS**exponent + 1e-9), 2)
        return (
            candidates.groupBy("group", "cell")
            .agg(F.count("*").alias("n"), *lower_bounds, *upper_bounds)
            .withColumn(
                "n_cuts",
                F.expr(f"least(floor(pow(n DIV {self._k}, {exponent}D)), {max_bins})"),
            )
        )

    def _opened(self, frontier: DataFrame, cells: DataFrame) -> DataFrame:
        """Expand each row to its child cells, at distance ``gap``. Rows in a leaf stay in it."""
        children = cells.withColumnRenamed("cell", "part").withColumn(
            "cell", F.regexp_replace("part", "/[^/]*$", "")
        )
        box_distance = self._length("greatest(low_{0} - {0}, {0} - high_{0}, 0)")
        return lookup_join(frontier, children, ["group", "cell"]).withColumns(
            {"gap": box_distance, "cell": F.coalesce("part", "cell")}
        )

    def _near_leaf(self, locations: DataFrame) -> DataFrame:
        """Descend greedily into the closest child cell that has at least ``k`` candidates."""
        frontier = locations.withColumn("cell", F.lit(""))
        for cells in self._depths[1:]:
            grouped = self._opened(
                frontier, cells.where(F.col("n") >= self._k)
            ).groupBy(self._place)
            frontier = grouped.agg(F.expr("min(struct(gap, cell)).cell AS cell"))
        return frontier

    def _leaves_in_reach(self, radii: DataFrame) -> DataFrame:
        frontier = radii.withColumn("cell", F.lit(""))
        for cells in self._depths[1:]:
            frontier = (
                self._opened(frontier, cells)
                .where("gap <= radius")
                .select(frontier.columns)
            )
        return frontier

    def _nearest(self, frontier: DataFrame) -> DataFrame:
        pairs = lookup_join(frontier, self._candidates, ["group", "cell"], "inner")
        with_distance = pairs.withColumn("distance", self._length("({0} - at_{0})"))
        within_radius = with_distance.where("distance <= radius").select(
            *self._place, "neighbour", "distance"
        )
        order_by = [round_for_ranking("distance"), "neighbour"]
        return top_k(within_radius, self._place, order_by, self._k).drop("rank_no")

    def _length(self, delta_template: str) -> Column:
        deltas = (delta_template.format(axis) for axis in self._axes)
        return F.sqrt(F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas)))
