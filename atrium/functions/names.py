"""Quoting of column names in SQL expressions."""

from __future__ import annotations


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + column.replace("`", "``") + "`"
