"""Batched execution of NumPy kernels over daily time series.

A series has one value per day, so its length is bounded by the date range regardless of the number
of underlying readings. Series are hash-partitioned across tasks and passed to Python as flat
arrays, with multiple series per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from atrium.functions.names import quoted
from atrium.operators.relational import drop_null_rows, hash_repartition

# Maximum number of series passed to a kernel in one call.
SERIES_PER_CALL = 256


class SeriesBatch(NamedTuple):
    """Flattened series, with series ``i`` at ``bounds[i]:bounds[i + 1]`` in ascending epoch days."""

    days: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the series index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


Kernel = Callable[[SeriesBatch], Iterable[Sequence[np.ndarray]]]


def map_series(
    daily_df: DataFrame,
    value_col: str,
    key_cols: Sequence[str],
    kernel: Kernel,
    result_schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each series, returning ``key_cols`` and the ``result_schema`` columns.

    The kernel yields an array with each row's series index followed by the result columns, using
    epoch days for dates and NaN for null. Days with a null value are dropped from its input.
    """
    point_struct = F.expr(
        f"struct(unix_date(visit_date) AS day, double({quoted(value_col)}) AS y)"
    )
    series_df = (
        hash_repartition(drop_null_rows(daily_df, "visit_date", value_col), *key_cols)
        .groupBy(*key_cols)
        .agg(F.sort_array(F.collect_list(point_struct)).alias("_points"))
        .selectExpr(*key_cols, "_points.day AS _days", "_points.y AS _values")
    )
    schema = StructType(
        [*series_df.select(*key_cols).schema, *StructType.fromDDL(result_schema)]
    )
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SERIES_PER_CALL):
                chunk = batch.slice(start, SERIES_PER_CALL)
                days, values = (
                    chunk[name].flatten().to_numpy() for name in ("_days", "_values")
                )
                offsets = chunk["_days"].offsets.to_numpy().astype(np.int64)
                for series_indices, *columns in kernel(
                    SeriesBatch(days, values, offsets - offsets[0])
                ):
                    key_arrays = [chunk[key].take(series_indices) for key in key_cols]
                    result_arrays = [
                        pa.array(column, from_pandas=True) for column in columns
                    ]
                    yield pa.record_batch(
                        [*key_arrays, *result_arrays], schema.names
                    ).cast(arrow_schema)

    return series_df.mapInArrow(apply_kernel, schema)


def make_per_series_kernel(
    series_func: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray] | None],
) -> Kernel:
    """Wrap a per-series ``series_func(days, values)`` as a kernel. A None result emits no rows."""

    def kernel(batch: SeriesBatch) -> Iterator[Sequence[np.ndarray]]:
        results = []
        for series_index, (start, end) in enumerate(pairwise(batch.bounds)):
            if columns := series_func(batch.days[start:end], batch.values[start:end]):
                results.append([np.full(len(columns[0]), series_index), *columns])
        if results:
            yield [np.concatenate(arrays) for arrays in zip(*results)]

    return kernel
