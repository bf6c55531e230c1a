"""Split CSV files into records using a single grammar, in parallel even within a large file.

A record ends at a line feed or carriage return outside quotes. A quote opens a field only at the
start of that field, and a doubled quote inside it is a literal quote. If a quote is never closed,
or not closed within ``MAX_RECORD_BYTES``, the lines it spans are not merged: each becomes a
separate record marked ``unclosed``.

Files are read as lines. Whether a line ends inside quotes depends only on its text and on whether
it started inside quotes. Each input split therefore reduces to two end states, one per start
state, and only these summaries need to be combined across splits to find all record boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from atrium.operators.relational import lookup_join, union_all
from atrium.sources.files import escape_glob
from atrium.sources.workspace import materialize

RAW_ENCODING = "ISO-8859-1"

MAX_RECORD_BYTES = 32 << 20

# Hadoop's line reader skips lines longer than this setting without buffering them in memory.
_MAX_LINE_LENGTH_KEY = "mapreduce.input.linerecordreader.line.maxlength"

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'

# A callable that reads a fixed set of files as text with the given reader options.
Scan = Callable[..., DataFrame]


def scan_lines(spark: SparkSession, paths: Sequence[str]) -> Scan:
    """Return a recursive text scan of the paths. Filters on ``_metadata`` prune whole files."""
    escaped_paths = [escape_glob(str(path)) for path in paths]
    return cache(
        lambda **options: spark.read.options(recursiveFileLookup=True, **options).text(
            escaped_paths
        )
    )


def filter_scan(scan: Scan, file_filter: Callable[[DataFrame], DataFrame]) -> Scan:
    """Return a scan restricted to the files selected by ``file_filter``."""
    return lambda **options: file_filter(scan(**options))


def split_records(
    scan: Scan, sep: str = ",", encoding: str = RAW_ENCODING
) -> DataFrame:
    """Split the scanned files into non-empty CSV records.

    Each ``record`` has its file ``path``, an increasing ``position`` and an ``unclosed`` flag.
    """
    lines_df = _decode_lines(scan(), encoding).where("text <> ''")
    opens_quote, stays_quoted = _quote_state_exprs(sep)
    aggs = (F.count("*").alias("n"), F.bool_or(opens_quote).alias("opens"))
    file_stats_df = lines_df.groupBy("path", "size").agg(*aggs)
    multiline_files_df = materialize(file_stats_df.where("opens"))
    max_file_size = multiline_files_df.agg(F.max("size")).first()[0]

    # Files in which no line leaves a quote open have no lines to merge, so they skip the shuffle.
    records_df = _add_position(lines_df).selectExpr(
        "path", "position", "text", "false AS unclosed"
    )
    if max_file_size is not None:
        may_exceed_limit = max_file_size >= MAX_RECORD_BYTES
        terminated_lines_df = _read_lines_with_terminators(
            scan, multiline_files_df, encoding, may_exceed_limit
        )
        merged_df = _merge_multiline_records(
            terminated_lines_df.withColumns(
                {"opens": opens_quote, "stays": stays_quoted}
            ),
            may_exceed_limit,
        )
        records_df = lookup_join(
            records_df, multiline_files_df, ["path"], "anti"
        ).unionByName(merged_df)
    return records_df.withColumnRenamed("text", "record")


def _quote_state_exprs(sep: str) -> tuple[Column, Column]:
    """Return the ``opens`` and ``stays`` predicates for whether a line ends inside quotes.

    ``opens`` assumes the line starts outside quotes; ``stays`` assumes it starts inside.
    """
    text = F.col("text")
    field_tail_pattern = f"[^{re.escape(sep)}]*+{re.escape(sep)}"
    open_quote_pattern = rf'(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!")){field_tail_pattern})*+"{_QUOTED_TEXT_PATTERN}\z'
    opens_quote = text.contains('"') & text.rlike(rf"\A{open_quote_pattern}")
    return opens_quote, text.rlike(
        rf'\A{_QUOTED_TEXT_PATTERN}(?:\z|"{field_tail_pattern}{open_quote_pattern})'
    )


def _decode_lines(scan_df: DataFrame, encoding: str) -> DataFrame:
    return scan_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size AS size",
        "_metadata.file_block_start AS split",
        f"decode(binary(value), '{encoding}') AS text",
    )


def _add_position(lines_df: DataFrame) -> DataFrame:
    index_in_partition = F.pmod(F.monotonically_increasing_id(), 2**33)
    return lines_df.withColumn(
        "position", F.col("split").cast("decimal(19)") * 2**33 + index_in_partition
    )


def _read_lines_with_terminators(
    scan: Scan, files_df: DataFrame, encoding: str, may_exceed_limit: bool
) -> DataFrame:
    """Read the lines of the given files, preserving their original line terminators.

    Spark's reader strips terminators, so it is set to split on only one kind at a time. A large
    file with too few of that kind loses lines to the length limit. If its line count does not
    match the expected ``n``, it is reread with the other terminator.
    """
    line_dfs = []
    for line_sep in "\n\r":
        segments_df = _decode_lines(
            scan(lineSep=line_sep, **{_MAX_LINE_LENGTH_KEY: MAX_RECORD_BYTES}), encoding
        )
        line_array = F.regexp_extract_all(
            F.concat("text", F.lit(line_sep)), F.lit(r"[^\r\n]*+[\r\n]++"), 0
        )
        lines_df = _add_position(segments_df.withColumn("text", F.explode(line_array)))
        if not may_exceed_limit:
            return lookup_join(lines_df, files_df, ["path"], "semi")
        non_empty_df = lines_df.where(r"left(text, 1) NOT IN ('\r', '\n')")
        line_counts_df = non_empty_df.groupBy("path").agg(F.count("*").alias("n"))
        complete_files_df = materialize(
            files_df.join(line_counts_df, ["path", "n"], "semi")
        )
        line_dfs.append(lookup_join(lines_df, complete_files_df, ["path"], "semi"))
        files_df = files_df.join(complete_files_df, "path", "anti")
        if files_df.isEmpty():
            return union_all(line_dfs)
    raise ValueError(
        f"{files_df.first().path} has too long a stretch without either kind of line end"
    )


def _merge_multiline_records(lines_df: DataFrame, may_exceed_limit: bool) -> DataFrame:
    """Merge lines into records, grouping by the number of records that end before each line."""
    split_window = Window.partitionBy("path", "split").orderBy("position")
    file_window = Window.partitionBy("path").orderBy("split")
    preceding_rows = (Window.unboundedPreceding, -1)
    lines_df = _accumulate_quote_state(lines_df, split_window)
    splits_df = lines_df.groupBy("path", "split").agg(
        *(
            F.max_by(state_col, "position").alias(state_col)
            for state_col in ("opens", "stays")
        ),
        F.expr("count_if(NOT opens) AS n_from_outside"),
        F.expr("count_if(NOT stays) AS n_from_inside"),
    )
    split_states_df = _accumulate_quote_state(splits_df, file_window).withColumn(
        "inside", F.lag("opens", 1, False).over(file_window)
    )
    n_record_ends = F.expr("sum(IF(inside, n_from_inside, n_from_outside))")
    split_offsets_df = split_states_df.select(
        *("path", "split", "inside"),
        F.zeroifnull(
            n_record_ends.over(file_window.rowsBetween(*preceding_rows))
        ).alias("n_earlier"),
        n_record_ends.over(Window.partitionBy("path")).alias("n_records"),
    )
    record_no_in_split = F.count_if(~F.col("is_open")).over(
        split_window.rowsBetween(*preceding_rows)
    )
    numbered_df = (
        lines_df.join(split_offsets_df, ["path", "split"])
        .withColumn("is_open", F.expr("IF(inside, stays, opens)"))
        .withColumn("record_no", F.col("n_earlier") + record_no_in_split)
    )

    record_key = ["path", "record_no"]
    is_unclosed = F.expr("record_no = n_records")
    if may_exceed_limit:
        record_sizes_df = (
            numbered_df.where("is_open")
            .groupBy(record_key)
            .agg(F.expr("sum(length(text)) overrun"))
        )
        numbered_df = lookup_join(
            numbered_df,
            record_sizes_df.where(F.col("overrun") > MAX_RECORD_BYTES),
            record_key,
        )
        is_unclosed |= F.col("overrun").isNotNull()
    merged_text_expr = (
        "array_join(sort_array(collect_list(struct(position, text))).text, '')"
    )
    return (
        numbered_df.groupBy(
            *record_key, F.when(is_unclosed, F.col("position")).alias("alone")
        )
        .agg(
            F.min("position").alias("position"),
            F.expr(rf"trim(TRAILING '\r\n' FROM {merged_text_expr}) AS text"),
        )
        .where("text <> ''")
        .selectExpr("path", "position", "text", "alone IS NOT NULL AS unclosed")
    )


def _accumulate_quote_state(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each step's ``opens`` and ``stays`` with their cumulative values over the window.

    Each step (a line or a split) preserves the quote state, toggles it, or sets it to a constant.
    The cumulative state is therefore the last value set, flipped once for each toggle since.
    """
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_toggled = (
        F.expr("count_if(opens AND NOT stays)").over(cumulative_window) % 2 == 1
    )
    last_set = F.last(F.expr("IF(opens = stays, opens <> swapped, NULL)"), True).over(
        cumulative_window
    )
    initial_states = {"opens": "false", "stays": "true"}
    return (
        steps.withColumn("swapped", is_toggled)
        .withColumn("last_set", last_set)
        .withColumns(
            {
                state_col: F.expr(f"coalesce(last_set, {initial}) <> swapped")
                for state_col, initial in initial_states.items()
            }
        )
        .drop("swapped", "last_set")
    )
