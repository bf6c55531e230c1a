"""Date helpers, including parsing of the day-first date strings sent by the footfall counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.functions.names import quoted

# Full match on day/month/four-digit year, with optional leading zeros. Year 0 is rejected.
DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"


def parse_date_sql(column: str = "date") -> str:
    """Return a SQL expression that parses a day-first date string, yielding null if invalid.

    The string is reordered and cast, which unlike ``to_date`` is independent of the session time
    zone and parser policy. Non-matching strings become ``--``, which casts to null.
    """
    iso_date_sql = (
        f"regexp_replace({quoted(column)}, r'{DATE_PATTERN}|(?s)^.*', '$3-$2-$1')"
    )
    return f"try_cast({iso_date_sql} AS DATE)"


def parse_date(column: str = "date", strict: bool = False) -> Column:
    """Parse a day-first date string. Invalid input yields null, or raises an error if ``strict``."""
    parsed_date = F.expr(parse_date_sql(column))
    if not strict:
        return parsed_date
    parse_error = F.raise_error(F.concat(F.lit("Invalid date: "), F.col(column)))
    return F.coalesce(parsed_date, F.when(F.col(column).isNotNull(), parse_error))


def iso_weekday(column: str | Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(column) + 1


def to_bigint(df: DataFrame, column: str) -> Column:
    """Convert a date (epoch days), timestamp (epoch microseconds) or integer column to bigint."""
    dtype = dict(df.dtypes)[column]
    value = F.col(quoted(column))
    if dtype == "timestamp":
        return F.unix_micros(value)
    if dtype not in ("date", "tinyint", "smallint", "int", "bigint"):
        raise TypeError(
            f"{column} must hold dates, timestamps or whole numbers, not {dtype}"
        )
    return (F.unix_date(value) if dtype == "date" else value).cast("bigint")
