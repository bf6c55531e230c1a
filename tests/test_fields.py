"""Test CSV field and date parsing against Python's parsers, using synthetic edge cases."""

from __future__ import annotations

import csv
import io
import math
import random
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from atrium.functions import fields
from atrium.functions.dates import parse_date
from atrium.series.daily import parse_dates
from atrium.sources.tables import create_local_df
from tests.messy import INVALID_DATES, EDGE_CASE_NUMBERS
from tests.support import collect_rows, session_settings


def evaluate(spark, texts, expression) -> dict:
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return dict(collect_rows(df.select("text", expression)))


def generate_number_strings() -> list[str]:
    rng = random.Random(0)
    fuzzed = (
        "".join(rng.choices("00159.e+- ", k=rng.randint(1, 7))) for _ in range(4000)
    )
    extremes = [
        "1." + "0" * 40 + "1",
        "0" * 60 + "7",
        "0e999",
        "9007199254740993.0",
        "1e-400",
    ]
    return sorted({*EDGE_CASE_NUMBERS, *extremes, *fuzzed})


def parse_exact_decimal(text: str) -> Decimal | None:
    if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text):
        return Decimal(text) if math.isfinite(float(text)) else None
    return None


def test_double_cast_accepts_only_finite_decimals(spark):
    actual = evaluate(
        spark, generate_number_strings(), fields.cast_field("text", "double")
    )
    assert actual == {
        t: None if parse_exact_decimal(t) is None else float(t)
        for t in generate_number_strings()
    }


def test_bigint_cast_accepts_64_bit_integers_in_any_notation(spark):
    def parse_bigint(text: str) -> int | None:
        value = parse_exact_decimal(text)
        is_valid = (
            value is not None and value == int(value) and -(2**63) <= value < 2**63
        )
        return int(value) if is_valid else None

    actual = evaluate(
        spark, generate_number_strings(), fields.cast_field("text", "bigint")
    )
    assert actual == {text: parse_bigint(text) for text in generate_number_strings()}


def test_only_exact_missing_tokens_become_null(spark):
    non_missing = [" NA", "NA ", "na", "NONE", " ", "0"]
    actual = evaluate(
        spark,
        [*fields.MISSING_TOKENS, *non_missing],
        fields.cast_field("text", "string"),
    )
    assert actual == {
        **dict.fromkeys(fields.MISSING_TOKENS),
        **dict(zip(non_missing, non_missing)),
    }


def test_custom_missing_tokens_support_quotes_and_backslashes(spark):
    missing = fields.is_missing("text", ["\\N", "n'a"])
    assert evaluate(spark, ["\\N", "n'a", "NA"], missing) == {
        "\\N": True,
        "n'a": True,
        "NA": False,
    }


def test_split_record_round_trips_csv_writer_output(spark):
    rng = random.Random(0)
    records = {}
    for _ in range(500):
        lengths = rng.choices(range(5), k=rng.randint(1, 5))
        row = ["".join(rng.choices('a,"\n\\ é', k=length)) for length in lengths]
        line = io.StringIO()
        csv.writer(
            line, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(row)
        records[line.getvalue().removesuffix("\r\n")] = row
    records['"' + 'x""' * 20_000 + '",1'] = ['x"' * 20_000, "1"]
    split = F.transform(fields.split_record("text"), fields.unquote)
    assert evaluate(spark, records, split) == records


def test_dates_parse_day_first_regardless_of_time_zone(spark):
    valid = {
        "1/2/2024": date(2024, 2, 1),
        "01/02/2024": date(2024, 2, 1),
        "29/2/2024": date(2024, 2, 29),
        "30/12/2011": date(2011, 12, 30),
    }
    # This time zone skipped 30 December 2011.
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        actual = evaluate(spark, [*valid, *INVALID_DATES, None], parse_date("text"))
    assert actual == {**valid, **dict.fromkeys([*INVALID_DATES, None])}


def test_strict_parsing_accepts_null_and_rejects_invalid_dates(table):
    parsed = parse_dates(table("fact_malls", [{"date": None}, {"date": "1/2/2024"}]))
    assert {row.date for row in parse_dates(parsed).collect()} == {
        None,
        date(2024, 2, 1),
    }
    with pytest.raises(SparkRuntimeException, match="Invalid date: 31/02/2024"):
        parse_dates(table("fact_malls", [{"date": "31/02/2024"}])).collect()
