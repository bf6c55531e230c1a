"""Change point and stuck counter detection for daily series.

Level shifts are detected with PELT (Killick, Fearnhead and Eckley, 2012), a pruned dynamic
programming algorithm that finds the exact optimum. It is vectorised across all series in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from atrium.series.batches import SeriesBatch, map_series

# Floating-point tolerance for treating two costs as tied, in units of the series variance.
_TIE_TOLERANCE = 1e-9


def detect_change_points(
    daily_df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    min_days: int = 7,
    penalty: float = 3.0,
) -> DataFrame:
    """Split each series into constant-mean "level" segments and find "stuck" runs of equal values.

    Weekday means are subtracted first. The segmentation minimises the squared deviations from the
    segment means plus ``penalty * ln(n)`` times the variance per change point. Ties prefer fewer
    change points, then earlier ones. Segments and runs have at least ``min_days`` values, unless
    the whole series is shorter. Missing days are skipped. Each output row holds a segment's
    ``kind``, date range, length and unadjusted mean.
    """
    if min_days < 1:
        raise ValueError("A span must hold at least one value")
    kernel = partial(_spans, min_days=min_days, penalty=penalty)
    schema = f"kind string, start_date date, end_date date, n_days bigint, avg_{value_col} double"
    return map_series(daily_df, value_col, keys, kernel, schema)


def _spans(
    batch: SeriesBatch, min_days: int, penalty: float
) -> Iterator[Sequence[np.ndarray]]:
    days, values, bounds = batch
    series_ids = batch.owners()
    level_bounds = _find_segment_bounds(
        _standardise_residuals(batch), bounds, min_days, penalty
    )
    run_bounds = np.union1d(bounds, np.flatnonzero(values[1:] != values[:-1]) + 1)
    for kind, edges, min_length in (
        ("level", level_bounds, 1),
        ("stuck", run_bounds, min_days),
    ):
        sums = np.add.reduceat(values, edges[:-1])
        lengths = np.diff(edges)
        valid_idx = np.flatnonzero(lengths >= min_length)
        first = edges[valid_idx]
        last = edges[valid_idx + 1] - 1
        n_days = lengths[valid_idx]
        kinds = np.full(len(valid_idx), kind)
        yield series_ids[first], kinds, days[first], days[last], n_days, sums[
            valid_idx
        ] / n_days


def _standardise_residuals(batch: SeriesBatch) -> np.ndarray:
    """Subtract weekday means and scale each series to unit variance, unless its variance is 0."""
    series_ids = batch.owners()
    _, first_idx, group_ids = np.unique(
        7 * series_ids + batch.days % 7, return_index=True, return_inverse=True
    )
    # Subtract each group's first value so that a constant weekday has residuals of exactly 0.
    shifted = batch.values - batch.values[first_idx][group_ids]
    residuals = (
        shifted - (np.bincount(group_ids, shifted) / np.bincount(group_ids))[group_ids]
    )
    std = np.sqrt(np.bincount(series_ids, residuals**2) / np.diff(batch.bounds))
    return residuals / np.where(std > 0, std, 1)[series_ids]


def _find_segment_bounds(
    values: np.ndarray, bounds: np.ndarray, min_days: int, penalty: float
) -> np.ndarray:
    """Return the start index of every segment in the batch, followed by the final end index."""
    segment_ends = _find_optimal_segment_ends(values, bounds, min_days, penalty)
    boundaries = [bounds]
    positions = bounds[:-1]
    stops = bounds[1:]
    while len(positions):
        positions = segment_ends[positions]
        positions, stops = positions[positions < stops], stops[positions < stops]
        boundaries.append(positions)
    return np.sort(np.concatenate(boundaries))


def _find_optimal_segment_ends(
    values: np.ndarray, bounds: np.ndarray, min_days: int, penalty: float
) -> np.ndarray:
    """Return the end of the first segment in the optimal segmentation of each series suffix.

    Iterating backwards resolves ties in favour of earlier change points. The sum of squared values
    is the same for every segmentation, so a segment's cost reduces to ``-sum**2 / length``.
    """
    lengths, stops = np.diff(bounds), bounds[1:]
    prefix_sums = np.append(0, np.cumsum(values))
    penalties = penalty * np.log(lengths)
    segment_ends = np.repeat(stops, lengths)
    costs = np.zeros(len(prefix_sums))
    n_segments = np.zeros(len(prefix_sums), np.int64)

    # Per candidate segment end: series id, remaining cost, tie-break rank and expiry step.
    series_id, end, tail_cost, rank = (
        np.arange(len(stops)),
        stops,
        np.zeros(len(stops)),
        stops,
    )
    expiry = lengths + 1
    for suffix_len in range(min_days, lengths.max() + 1):
        active = np.flatnonzero(lengths >= suffix_len)
        if suffix_len >= 2 * min_days:
            new_end = stops[active] - suffix_len + min_days
            new_candidates = (
                active,
                new_end,
                costs[new_end],
                n_segments[new_end] * len(prefix_sums) + new_end,
                lengths[active] + 1,
            )
            series_id, end, tail_cost, rank, expiry = map(
                np.append, (series_id, end, tail_cost, rank, expiry), new_candidates
            )
        unexpired = np.flatnonzero(expiry > suffix_len)
        series_id, end, tail_cost, rank, expiry = (
            column[unexpired] for column in (series_id, end, tail_cost, rank, expiry)
        )

        start = stops[series_id] - suffix_len
        total_cost = tail_cost - (prefix_sums[end] - prefix_sums[start]) ** 2 / (
            end - start
        )
        min_cost = np.full(len(stops), np.inf)
        best_rank = np.full(len(stops), np.iinfo(np.int64).max)
        np.minimum.at(min_cost, series_id, total_cost)
        excess = total_cost - min_cost[series_id]
        np.minimum.at(
            best_rank,
            series_id[excess <= _TIE_TOLERANCE],
            rank[excess <= _TIE_TOLERANCE],
        )

        suffix_start = stops[active] - suffix_len
        costs[suffix_start] = min_cost[active] + penalties[active]
        n_segments[suffix_start], segment_ends[suffix_start] = np.divmod(
            best_rank[active] + len(prefix_sums), len(prefix_sums)
        )

        # Prune candidates that cost more than a change point here, once min_days allows one.
        dominated = np.flatnonzero(excess > penalties[series_id] + _TIE_TOLERANCE)
        expiry[dominated] = np.minimum(expiry[dominated], suffix_len + min_days)
    return segment_ends
