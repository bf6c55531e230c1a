"""Command-line interface: ``python -m atrium <job> <data_dir> [options]``.

Each public function in a ``jobs`` module becomes a subcommand, with its keyword arguments as options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from atrium.session import build_session
from atrium.sources.files import exists, validate_no_path_overlap
from atrium.sources.tables import write_table

JOB_PACKAGES = (
    "plans",
    "quality",
    "malls",
    "stores",
    "series",
    "network",
    "mix",
    "models",
    "streaming",
)

OPTION_HELP = {
    "error": "tolerated error, as a share of the pairs of connected stores",
    "fmt": "format of the intermediate tables: csv or parquet",
    "horizon": "days to forecast",
    "k": "rows per mall, store or query, number of segments, or width of the outlier fences",
    "level": "category column: bl1_label, bl2_label or bl3_label",
    "mall_id": "the one mall to show",
    "max_change": "share by which a category's area may grow or shrink",
    "max_labels": "categories above which the job stops rather than exhaust this machine's memory",
    "max_tokens": "tokens above which a document is flagged",
    "max_turnover": "changes that no rule forces, as a share of a mall's tenants",
    "n_buckets": "parts of a new result table that are rewritten apart from one another",
    "n_deliveries": "parts in which stored files are landed",
    "out_dir": "root of everything the job writes, instead of a new shared folder",
    "store_code": "the one store to show",
    "strict": "fail on malformed input instead of setting it aside",
    "test_days": "last days of each series that are held out to judge the forecast",
    "tokenizer_dir": "folder of the vocabulary files, instead of TOKENIZER_DIR",
}


def discover_jobs(
    subjects: Sequence[str] = JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions of the given packages, keyed by name."""
    jobs = {}
    for package in subjects:
        module = importlib.import_module(f"atrium.{package}.jobs")
        for name, job in vars(module).items():
            if (
                inspect.isfunction(job)
                and job.__module__ == module.__name__
                and name[0] != "_"
            ):
                jobs[name] = job
    return jobs


def build_parser(subjects: Sequence[str] = JOB_PACKAGES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "data_dir", help="folder of Parquet tables, cleaned CSV or raw CSV files"
    )
    common_parser.add_argument(
        "--save", help="new path for the result: CSV if .csv, else Parquet"
    )
    common_parser.add_argument(
        "--show", type=int, default=50, help="rows of the result to print"
    )
    common_parser.add_argument(
        "--master", help="Spark master, if not set by spark-submit"
    )

    parser = argparse.ArgumentParser(
        "atrium", description="Shopping-centre analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for name, job in discover_jobs(subjects).items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, subjects: Sequence[str] = JOB_PACKAGES
) -> None:
    """Run one job, logging each read and write, and print the first rows of its result."""
    options = vars(build_parser(subjects).parse_args(argv))
    job, save_path, n_rows, master = (
        options.pop(name) for name in ("job", "save", "show", "master")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("atrium").setLevel(logging.INFO)

    spark = build_session(master)
    if save_path:
        validate_no_path_overlap(spark, save_path, options["data_dir"])
        if exists(spark, save_path):
            raise SystemExit(f"{save_path} already exists")
    result_df = job(spark, **options)
    if save_path:
        result_df = write_table(result_df, save_path)
    result_df.show(n_rows, truncate=60)


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    type_hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is parameter.empty:
            continue
        flag = "--" + name.replace("_", "-")
        arg_type = next(iter(typing.get_args(type_hints[name])), type_hints[name])
        help_text = OPTION_HELP[name] + (
            " (default: %(default)s)" if parameter.default else ""
        )
        if arg_type is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        else:
            parser.add_argument(
                flag, type=arg_type, default=parameter.default, help=help_text
            )
