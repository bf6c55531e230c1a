"""Compare end-to-end job results with plain Python reference implementations."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from atrium.llm import jobs
from atrium.llm.corpus import train_corpus_quality_model
from atrium.llm.filters.signals import measure
from tests.llm.corpora import read_column_by_id
from tests.support import assert_same_rows

WORD_PATTERN = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(params=["sample_dir", "awkward_corpus"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_texts(
    data_dir: str, table: str = "documents", column: str = "text"
) -> dict[int, str]:
    return {
        key: text or ""
        for key, text in read_column_by_id(data_dir, table, column).items()
    }


def windows(words: list, width: int) -> list[tuple]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def test_quality_scores(spark, data_dir):
    model = train_corpus_quality_model(spark, data_dir)
    expected = []
    for doc_id, text in read_texts(data_dir).items():
        signals, log_odds = measure([text.encode()])[0].tolist(), model.intercept
        for term in model.terms:
            bins = (
                bisect_left(edges, signals[i])
                for i, edges in zip(term.features, term.edges)
            )
            log_odds += term.table[tuple(bins)]
        score = 1 / (1 + math.exp(-log_odds))
        expected.append(
            (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1, score, int(score >= 0.5))
        )
    assert_same_rows(
        jobs.quality_scores(spark, data_dir).drop("weakest_term"), expected
    )


def test_quality_verdicts(spark, data_dir):
    def normalize_line(line: str) -> tuple:
        return tuple(WORD_PATTERN.findall(re.sub("[1-9]", "0", line.lower())))

    def count_dissimilar_texts(texts: set[str]) -> int:
        representatives = []
        for shingles in (
            set(windows(WORD_PATTERN.findall(text.lower()), 5)) or {text}
            for text in texts
        ):
            if all(
                2 * len(shingles & other) < len(shingles | other)
                for other in representatives
            ):
                representatives.append(shingles)
        return len(representatives)

    texts = read_texts(data_dir)
    hosts = read_column_by_id(data_dir, "documents", "source")
    texts_by_host_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in filter(WORD_PATTERN.search, text.split("\n")):
            texts_by_host_line[hosts[doc_id], normalize_line(line)].add(text)
    boilerplate = {
        key
        for key, group in texts_by_host_line.items()
        if len(group) > 5 and count_dissimilar_texts(group) > 5
    }

    expected = []
    for doc_id, text in texts.items():
        words, lines = WORD_PATTERN.findall(text), list(
            filter(WORD_PATTERN.search, text.split("\n"))
        )
        counts = Counter(ngrams := windows(words, 5))
        repeated_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(5)
        }
        removed_lines = [
            line
            for line in map(normalize_line, lines)
            if (hosts[doc_id], line) in boilerplate
        ]
        n_words = len(words)
        n_removed_words = sum(map(len, removed_lines))
        failed = n_words < 10 or 100 * len(repeated_positions) > 20 * n_words
        is_kept = (
            not failed
            and 2 * n_removed_words <= n_words
            and n_words - n_removed_words >= 10
        )
        size_stats = (n_words, sum(map(len, words)), sum(map(text.count, "#*$%&|<>")))
        repetition_stats = (len(lines) - len(set(lines)), len(repeated_positions))
        expected.append(
            (
                doc_id,
                *size_stats,
                *repetition_stats,
                failed,
                is_kept,
                len(removed_lines),
                n_removed_words,
            )
        )
    assert boilerplate
    assert_same_rows(jobs.quality_verdicts(spark, data_dir), expected)


def test_archived_pages(spark, data_dir):
    payloads = {
        page_id: html.encode()
        for page_id, html in read_texts(data_dir, "pages", "html").items()
    }
    latest_page_ids = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = []
    for page_id, payload in payloads.items():
        is_revisit = len(payload) >= 1000 and latest_page_ids[payload] != page_id
        record = (
            ("revisit", latest_page_ids[payload]) if is_revisit else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record)
        )
    assert_same_rows(jobs.archived_pages(spark, data_dir), expected)


def test_benchmark_overlap(spark, data_dir):
    def tokenize(text: str) -> list[bytes]:
        return re.findall(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.encode().lower())

    items_by_ngram = defaultdict(set)
    for item_id, text in read_texts(data_dir, "benchmark").items():
        for ngram in windows(words := tokenize(text), min(len(words), 10) or 1):
            items_by_ngram[ngram].add(str(item_id))
    widths = set(map(len, items_by_ngram))
    expected = []
    for doc_id, text in read_texts(data_dir).items():
        words, matched_positions, matched_items = tokenize(text), set(), set()
        for start, ngram in (
            pair for width in widths for pair in enumerate(windows(words, width))
        ):
            if ngram in items_by_ngram:
                matched_positions.update(range(start, start + len(ngram)))
                matched_items |= items_by_ngram[ngram]
        digest = hashlib.sha256(",".join(sorted(matched_items)).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_items),
                digest,
                bool(matched_positions),
            )
        )
    assert_same_rows(jobs.benchmark_overlap(spark, data_dir), expected)
