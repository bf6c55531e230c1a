"""Fixtures for edge-case and empty corpus data directories."""

from __future__ import annotations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_VECTORS,
    make_low_quality_text,
    prose,
    write_corpus,
)


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    """Corpus with edge-case texts, duplicates, boilerplate, contamination and null non-id fields."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(seed, 4 * seed)}\nPage {seed} of  THE Archive\n"
            for seed in range(10, 40)
        ),
        *(make_low_quality_text(seed) for seed in range(100, 115)),
        *[prose(200)] * 12,
        f"{prose(201)} {prose(900, 30).upper()} {prose(202)}",
        f"{prose(203)} Short-Item! {prose(204)}",
        prose(205, 30_000),
    ]
    sources = ("a", "b", None)
    html_pages = [
        None,
        "",
        *(f"<p>{prose(seed % 3, 60 + 70 * (seed % 3))}</p>" for seed in range(9)),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("awkward"),
        documents=[
            (i, text, None, sources[i % 3], None) for i, text in enumerate(texts)
        ],
        labels=[
            (i, None if i % 9 == 0 else int(not 45 <= i < 60)) for i in range(15, 80)
        ],
        benchmark=[
            (9, prose(900, 30)),
            (10, prose(900, 12)),
            (11, "short item"),
            (12, None),
            (13, "?"),
        ],
        pages=[
            (i, f"http://example.org/{i % 4}" if i % 5 else None, html)
            for i, html in enumerate(html_pages)
        ],
        embeddings=[
            (25 * i, vector, i % 2) for i, vector in enumerate(EDGE_CASE_VECTORS * 3)
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("nothing"))
