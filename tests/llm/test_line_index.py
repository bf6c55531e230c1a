"""Prefix search on the sorted line index matches a full scan, regardless of shard count."""

from __future__ import annotations

import pytest

from atrium.llm.storage import prepare_dataset_path, read_manifest
from atrium.llm.web import index
from atrium.sources.tables import create_local_df
from tests.support import assert_same_rows

LINES = [*(f"host{i % 37}/page{i}" for i in range(600)), *["hot/"] * 300]
PREFIXES = [
    "a",
    "host1",
    "host1/",
    "host30/page3",
    "host7/page7",
    "host7/page7",
    "hot",
    "z",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder = prepare_dataset_path(spark, str(tmp_path_factory.mktemp("lines")))
    index.write_index(create_local_df(spark, zip(LINES), "line string"), folder, 4, 20)
    assert read_manifest(spark, folder).count() > 40
    return folder


@pytest.mark.parametrize("max_routes", [1, 7, 1000])
def test_search_matches_full_scan_and_limits_collected_ranges(
    spark, folder, monkeypatch, max_routes
):
    original_route, range_counts = index._route, []

    def spy_route(requests, get_prefixes, ranges, name):
        range_counts.append(ranges.count())
        return original_route(requests, get_prefixes, ranges, name)

    monkeypatch.setattr(index, "_route", spy_route)
    monkeypatch.setattr(index, "MAX_ROUTES", max_routes)
    requests = create_local_df(spark, zip(PREFIXES), "start string")
    result = index.search_index(requests, folder, lambda start: [start])
    assert_same_rows(
        result, [(line,) for line in LINES if line.startswith(tuple(PREFIXES))]
    )
    assert 0 < sum(range_counts) <= max_routes
