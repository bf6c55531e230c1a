"""Helpers for partitioning streaming state by event-time week.

A watermark bounds a stream's work by evicting old state, so it has to drop late rows. Here, state
is instead a table partitioned by week. A batch reads only the weeks that its dates affect, so the
cost of on-time rows does not grow with history, and a late row updates its own week's partition.
"""

from __future__ import annotations

from atrium.sources.versioned import hash_bucket_expr


def week_partition_expr(date_col: str, key_col: str, n_buckets: int) -> str:
    """Return a partition expression combining a date's week start (Monday) and a key's bucket."""
    return f"concat(trunc({date_col}, 'week'), '_', {hash_bucket_expr(key_col, n_buckets)})"


def week_of(partition: str) -> str:
    """Return the Monday of a ``week_partition_expr`` partition, as a string that sorts by date."""
    return partition.partition("_")[0]


def get_partition_bucket(partition: str) -> str:
    """Return the hash bucket of a ``week_partition_expr`` partition."""
    return partition.partition("_")[2]
