"""Exact top-k maximum inner product search (MIPS) without scoring every query-item pair.

Items are bucketed into cells by dominant component and norm. A cell's bounding box and its maximum
norm each give an upper bound on its items' scores for a query. Scoring a few high-norm items from
the highest-bound cells gives each query a score threshold, and cells bounded below it are pruned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atrium.operators.ordering import with_positions, top_k
from atrium.operators.relational import expand_range, lookup_join
from atrium.sources.workspace import materialize

# Norms are bucketed into log-scale bands, clamped to +/- _LAST_BAND around a norm of 1.
# This bounds the number of cells regardless of the item count.
_BANDS_PER_DOUBLING = 4
_LAST_BAND = 64


def top_inner_products(
    queries: DataFrame, items: DataFrame, excluded: DataFrame, width: int, k: int
) -> DataFrame:
    """Return the top ``k`` ``item`` values per ``query``, with their ``score`` and ``rank_no``.

    Both inputs must be materialized, with unique ids and ``factors`` arrays of length ``width``.
    ``excluded`` holds distinct query-item pairs to omit. Ties are broken by the smaller item id,
    and a query with fewer than ``k`` eligible items returns all of them.
    """
    return _select_top_items(
        generate_candidate_pairs(queries, items, excluded, width, k), excluded, width, k
    )


def generate_candidate_pairs(
    queries: DataFrame, items: DataFrame, excluded: DataFrame, width: int, k: int
) -> DataFrame:
    """Return the pairs to score, with both factor arrays and the query's threshold ``floor``."""
    magnitudes = "transform(factors, x -> abs(x))"
    dominant_dim = f"array_position({magnitudes}, array_max({magnitudes}))"
    band = f"floor({_BANDS_PER_DOUBLING} * log2(length))"
    bucketed_items = items.withColumn(
        "length", F.sqrt(_dot_product("factors", "factors", width))
    ).selectExpr(
        *("item", "length", "factors AS item_factors"),
        f"{dominant_dim} * int(sign(factors[{dominant_dim} - 1])) AS direction",
        f"least(greatest({band}, -{_LAST_BAND}), {_LAST_BAND}) AS band",
    )
    cell_keys = ["direction", "band"]
    bucketed_items = materialize(
        with_positions(bucketed_items, cell_keys, [F.desc("length"), "item"])
    )
    query_cells = _with_cell_upper_bounds(queries, bucketed_items, width)

    excluded_counts = excluded.groupBy("query").agg(F.count("*").alias("n_excluded"))
    bound_window = Window.partitionBy("query").orderBy(F.desc("cap"), *cell_keys)
    n_preceding = F.sum("n").over(bound_window) - F.col("n")
    n_seeds = F.least("n", k + F.zeroifnull("n_excluded") - n_preceding)
    seed_cells = query_cells.join(excluded_counts, "query", "left").select(
        "query",
        "factors",
        *cell_keys,
        n_seeds.alias("n_wanted"),
        F.lit(-float("inf")).alias("floor"),
    )
    seed_positions = expand_range(seed_cells, F.lit(0), F.col("n_wanted"), "position")
    seed_top_k = _select_top_items(
        lookup_join(seed_positions, bucketed_items, [*cell_keys, "position"]),
        excluded,
        width,
        k,
    )
    thresholds = materialize(
        seed_top_k.groupBy("query").agg(F.min("score").alias("floor"))
    )

    candidate_cells = _with_cell_upper_bounds(
        queries.join(thresholds, "query"), bucketed_items, width
    ).where("cap >= floor")
    return lookup_join(candidate_cells, bucketed_items, cell_keys, "inner")


def _with_cell_upper_bounds(
    queries: DataFrame, bucketed_items: DataFrame, width: int
) -> DataFrame:
    """Return one row per query and cell, with the item count ``n`` and score bound ``cap``."""

    def corner_sql(agg_func: str) -> str:
        return (
            "array("
            + ", ".join(f"{agg_func}(item_factors[{i}])" for i in range(width))
            + ")"
        )

    agg_exprs = (
        "count(*) n",
        "max(length) longest",
        f"{corner_sql('min')} low",
        f"{corner_sql('max')} high",
    )
    cell_stats = bucketed_items.groupBy("direction", "band").agg(
        *map(F.expr, agg_exprs)
    )
    cell_array = cell_stats.select(F.collect_list(F.struct("*"))).scalar()
    dim_bound_template = "greatest(factors[{0}] * low[{0}], factors[{0}] * high[{0}])"
    box_bound = F.expr(" + ".join(map(dim_bound_template.format, range(width))))
    # The margin allows for floating-point error in both norms.
    norm_bound = (
        F.sqrt(_dot_product("factors", "factors", width))
        * F.col("longest")
        * (1 + 1e-12)
    )
    return queries.select("*", F.inline(cell_array)).select(
        *queries.columns,
        "direction",
        "band",
        "n",
        F.least(box_bound, norm_bound).alias("cap"),
    )


def _select_top_items(
    pairs: DataFrame, excluded: DataFrame, width: int, k: int
) -> DataFrame:
    scored = pairs.withColumn("score", _dot_product("factors", "item_factors", width))
    candidates = scored.where("score >= floor").select("query", "item", "score")
    eligible = candidates.join(excluded, ["query", "item"], "left_anti")
    return top_k(eligible, ["query"], [F.desc("score"), "item"], k)


def _dot_product(left: str, right: str, width: int) -> Column:
    return F.expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(width)))
