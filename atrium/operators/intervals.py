"""Interval overlap join, implemented as an equi-join on hierarchical bins.

The axis is binned at several levels, each sixteen times coarser than the last. An interval's base
level (``_home``) is the finest at which its length guarantees at most two bins, which bounds row
replication for any length. Two intervals are joined only at the longer one's base level, and the
match is kept only in the bin where their overlap starts. Each pair is therefore emitted once, and
the rows of a join key are distributed across its bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.functions.dates import to_bigint
from atrium.functions.names import quoted
from atrium.operators.relational import (
    drop_null_rows,
    lookup_join,
    require_disjoint_columns,
)

_BITS_PER_LEVEL = 4
_TOP_LEVEL = 15

Bounds = tuple[str, str]


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_bounds: Bounds,
    right_bounds: Bounds,
    how: str = "inner",
) -> DataFrame:
    """Join rows with equal ``keys`` whose intervals overlap in at least one point.

    The bounds name each side's inclusive start and end columns: dates, timestamps or integers.
    Pass the same column twice for a point-in-interval join. Rows with a null key or bound, or an
    end before their start, never match; ``how="left"`` also keeps such left rows.
    Both inputs are read more than once, so they should be materialized or cheap to recompute.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    require_disjoint_columns(left, right, keys)
    left_df = _with_bin_level(left, keys, left_bounds)
    right_df = _with_bin_level(right, keys, right_bounds)
    base_levels = left_df.selectExpr("_home", "true").union(
        right_df.selectExpr("_home", "false")
    )
    # Safe to collect: at most one row per side and level.
    join_levels = [tuple(row) for row in base_levels.distinct().collect()] or [
        (0, True)
    ]

    overlap_start = "greatest(_left_first, _right_first)"
    pairs = (
        _explode_to_bins(left_df, join_levels, is_left=True)
        .join(
            _explode_to_bins(right_df, join_levels, is_left=False),
            [*keys, "_level", "_left_hosts", "_bin"],
        )
        .where(f"{overlap_start} <= least(_left_last, _right_last)")
        .where(f"_bin = shiftright({overlap_start}, {_BITS_PER_LEVEL} * _level)")
        .select(*map(quoted, [*left.columns, *right.drop(*keys).columns]))
    )
    if how == "inner":
        return pairs
    interval_columns = list(dict.fromkeys([*keys, *left_bounds]))
    matched = pairs.select(*map(quoted, interval_columns)).distinct()
    unmatched = lookup_join(left, matched, interval_columns, "left_anti")
    return pairs.unionByName(unmatched, allowMissingColumns=True)


def _with_bin_level(df: DataFrame, keys: Sequence[str], bounds: Bounds) -> DataFrame:
    start, end = (to_bigint(df, bound) for bound in bounds)
    length_bits = "log2(1D + try_subtract(_last, _first))"
    return (
        drop_null_rows(df, *keys, *bounds)
        .withColumns({"_first": start, "_last": end})
        .where("_first <= _last")
        .withColumn(
            "_home",
            F.expr(
                f"int(least(ceil({length_bits} / {_BITS_PER_LEVEL}), {_TOP_LEVEL}))"
            ),
        )
    )


def _explode_to_bins(
    df: DataFrame, join_levels: Sequence[tuple[int, bool]], is_left: bool
) -> DataFrame:
    """Explode each row into bins at its base level and at the other side's coarser base levels.

    ``_left_hosts`` is true when the left row determines the join level, which includes ties.
    """
    level_structs = ", ".join(
        f"({level} AS _level, {from_left} AS _left_hosts)"
        for level, from_left in join_levels
    )
    probe_condition = "_level > _home" if is_left else "_level >= _home"
    bin_bounds = (
        f"shiftright({bound}, {_BITS_PER_LEVEL} * _level)"
        for bound in ("_first", "_last")
    )
    prefix = "_left" if is_left else "_right"
    return (
        df.selectExpr("*", f"inline(array({level_structs}))")
        .where(f"IF(_left_hosts = {is_left}, _level = _home, {probe_condition})")
        .withColumn("_bin", F.expr(f"explode(sequence({', '.join(bin_bounds)}))"))
        .withColumnsRenamed({"_first": f"{prefix}_first", "_last": f"{prefix}_last"})
        .drop("_home")
    )
