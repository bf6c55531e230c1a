"""Aggregate expressions for the KPIs. Each is a ratio of sums, allowing map-side aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places used when ranking doubles, so that summation order cannot break a tie.
RANKING_DECIMALS = 9


def sum_or_zero(value: str | Column) -> Column:
    """Sum a column, returning 0 instead of null if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_if(condition: Column, value: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 if none match."""
    return sum_or_zero(F.when(condition, F.col(value)))


def paired_sum(value: str, other: str) -> Column:
    """Sum ``value`` over the rows where ``other`` is not null."""
    return F.expr(f"sum(IF({other} IS NULL, NULL, {value}))")


def ratio_of_sums(numerator: str, denominator: str) -> Column:
    """Divide two sums over the rows where both columns are non-null; null if the divisor is 0."""
    return F.try_divide(
        paired_sum(numerator, denominator), paired_sum(denominator, numerator)
    )


def effective_weight(value: str, weight: str) -> Column:
    """Return ``weight`` if it is positive and ``value`` is not null, otherwise null."""
    return F.expr(f"IF({value} IS NOT NULL AND {weight} > 0, {weight}, NULL)")


def weighted_mean(value: str, weight: str) -> Column:
    """Compute the weighted mean of ``value`` over rows with positive ``weight``; null if none."""
    valid_weight = effective_weight(value, weight)
    return F.try_divide(F.sum(valid_weight * F.col(value)), F.sum(valid_weight))


def entropy_from_sums(n_labels: Column, total: Column, n_log_n: Column) -> Column:
    """Compute Shannon entropy ``-sum(p ln p)`` from label count sums ``sum(n)``, ``sum(n ln n)``."""
    shannon_entropy = F.log(total) - F.try_divide(n_log_n, total)
    return F.when(n_labels == 1, 0.0).when(n_labels > 1, shannon_entropy)


def entropy(count: Column) -> Column:
    """Compute the Shannon entropy of a group of positive label counts, ignoring nulls."""
    return entropy_from_sums(F.count(count), F.sum(count), F.sum(count * F.log(count)))


def regression_metrics(label: str, prediction: str) -> list[Column]:
    """Return ``rmse``, ``mae`` and ``r2`` aggregates; ``r2`` is null if the labels are constant."""
    residual = F.col(label) - F.col(prediction)
    mse = F.avg(residual * residual)
    r2 = 1 - F.try_divide(mse, F.var_pop(label))
    return [
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(residual)).alias("mae"),
        F.when(F.max(label) > F.min(label), r2).alias("r2"),
    ]


def round_for_ranking(value: str | Column) -> Column:
    """Round a double to the precision used for ranking."""
    return F.round(value, RANKING_DECIMALS)
