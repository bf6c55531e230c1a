"""CSV field parsing: missing values, numeric casts and quoting.

Functions take the name of a string column. Expressions are built as SQL strings because ingestion
applies them to dozens of columns at once, and a string reaches the JVM in a single call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from atrium.functions.names import quoted

# Tokens that represent a missing value. Matching is exact, so a padded token is a regular string.
MISSING_TOKENS = (
    "",
    "NA",
    "NaN",
    "N/A",
    "NULL",
    "None",
    "n/a",
    "nan",
    "null",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER_PATTERN = r"r'^ *[+-]?\d++ *\z'"
_ZERO_FRACTION_PATTERN = r"r'^ *[+-]?\d++(\.0*+)? *\z'"
_DECIMAL_PATTERN = r"r'^ *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z'"

# Matches one field and its trailing comma. A field is quoted only if it starts with a quote.
_CSV_FIELD_PATTERN = r"""r'("(?:[^"]++|"")*+"[^,]*+|[^,]*+),'"""


def is_missing(column: str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return whether a field is null or one of the missing-value tokens."""
    return F.expr(_is_missing_sql(quoted(column), tokens))


def cast_field(
    column: str, data_type: str, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Cast a field to ``string``, ``double`` or ``bigint``, yielding null if missing or invalid."""
    return F.expr(_cast_sql(quoted(column), data_type, tokens))


def cast_fields(columns: Sequence[str], data_type: str) -> Column:
    """Cast several fields to one type, as ``cast_field`` does, and return them as an array.

    The cast appears only once, which keeps a wide table's generated code small enough for the JIT.
    """
    cast_expr = _cast_sql("field", data_type, MISSING_TOKENS)
    return F.expr(
        f"transform(array({', '.join(map(quoted, columns))}), field -> {cast_expr})"
    )


def infer_field_type(column: str) -> Column:
    """Infer the narrowest type that fits a field as written, or null if the field is missing.

    The type names sort from narrowest to widest, so their ``max`` gives the type of the column.
    """
    field = quoted(column)
    return F.expr(f"""
        CASE WHEN {_is_missing_sql(field, MISSING_TOKENS)} THEN NULL
             WHEN {field} RLIKE {_INTEGER_PATTERN} AND try_cast({field} AS BIGINT) IS NOT NULL THEN 'bigint'
             WHEN {_to_double_sql(field)} IS NOT NULL THEN 'double'
             ELSE 'string' END""")


def split_record(column: str) -> Column:
    """Split a CSV record of unknown width into an array of fields, preserving their quotes."""
    record = quoted(column)
    return F.expr(f"""
        IF(contains({record}, '"'),
           regexp_extract_all(concat({record}, ','), {_CSV_FIELD_PATTERN}, 1),
           split({record}, ','))""")


def count_fields(column: str) -> Column:
    """Count the fields in a CSV record."""
    return F.array_size(split_record(column))


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _cast_sql(field: str, data_type: str, tokens: Sequence[str]) -> str:
    if data_type == "string":
        return f"IF({_is_missing_sql(field, tokens)}, NULL, {field})"
    if data_type == "double":
        return _to_double_sql(field)
    if data_type == "bigint":
        return _to_bigint_sql(field)
    raise ValueError(f"Fields are string, double or bigint, not {data_type}")


def _is_missing_sql(field: str, tokens: Sequence[str]) -> str:
    escaped = (token.replace("\\", "\\\\").replace("'", "\\'") for token in tokens)
    literals = ", ".join(f"'{token}'" for token in escaped)
    return (
        f"({field} IS NULL OR {field} IN ({literals}))"
        if tokens
        else f"{field} IS NULL"
    )


def _to_double_sql(field: str) -> str:
    number = f"try_cast({field} AS DOUBLE)"
    return f"IF({field} RLIKE {_DECIMAL_PATTERN} AND abs({number}) < double('inf'), {number}, NULL)"


def _to_bigint_sql(field: str) -> str:
    """Return SQL that parses integers in decimal or scientific notation without precision loss.

    A value is an integer if its last non-zero digit comes before the decimal point once the
    exponent is applied.
    """
    n_significant = (
        rf"length(trim(TRAILING '0' FROM regexp_replace({field}, r'[eE].*|\D', '')))"
    )
    n_integer_digits = rf"length(regexp_extract({field}, r'^ *[+-]?(\d*)', 1))"
    exponent = rf"try_cast(regexp_extract(concat({field}, 'e0'), r'[eE]([+-]?\d+)', 1) AS DOUBLE)"
    return f"""
        CASE WHEN {field} RLIKE {_ZERO_FRACTION_PATTERN}
                  THEN try_cast(substring_index({field}, '.', 1) AS BIGINT)
             WHEN NOT {field} RLIKE {_DECIMAL_PATTERN} THEN NULL
             WHEN {n_significant} = 0 THEN 0
             WHEN {n_significant} <= {n_integer_digits} + {exponent}
                  THEN try_cast(try_cast({field} AS DECIMAL(38, 0)) AS BIGINT) END"""
