"""Test lossless WARC archive round trips and main-text extraction from HTML pages."""

from __future__ import annotations

import gzip
import html
import random
import re
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from atrium.llm.boosting.trees import fit_boosted_trees
from atrium.llm.web.archive import find_captures, read_captures, write_archive
from atrium.llm.web.dom import parse_page
from atrium.llm.web.features import DomForest, extract_node_features
from atrium.llm.web.index import search_shard
from atrium.llm.web.layouts import training_page
from atrium.llm.web.main_text import (
    select_content_nodes,
    extract_main_text,
    fit_extractor,
    generate_layout_examples,
)
from atrium.llm.web.urls import to_surt_key
from atrium.sources.tables import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, read_column_by_id, prose
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://me@WWW.Example.org:443/A?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("example.org/é x\r\n", "org,example)/%c3%a9%20x%0d%0a"),
        ("http://192.0.2.1/", "192.0.2.1)/"),
        (None, "about:blank)/"),
    ],
)
def test_converts_url_to_surt_key(url, key):
    assert to_surt_key(url) == key


def test_archive_round_trips_all_payloads(spark, as_if_large, tmp_path):
    large_payload = "é" * 500
    small_payload = "x" * 999
    other_payloads = [*EDGE_CASE_TEXTS, "a\r\n\r\nWARC/1.1\r\n\r\n", prose(1, 300_000)]
    rows = [
        *(
            (page_id, "http://example.org/same", large_payload)
            for page_id in (1, 3, 2, None)
        ),
        *[(4, None, small_payload)] * 2,
        *(
            (page_id, f"http://example.org/a b\n{page_id}", text)
            for page_id, text in enumerate(other_payloads, 10)
        ),
    ]
    pages_df = create_local_df(spark, rows, PAGE_SCHEMA)
    path = str(tmp_path)
    write_archive(pages_df, path, file_bytes=1500, block_lines=2, shard_lines=3)

    captures_df = read_captures(find_captures(pages_df, path), path)
    expected = [
        (
            page_id,
            (text or "").encode(),
            *(
                ("revisit", 3)
                if text == large_payload and page_id != 3
                else ("response", None)
            ),
        )
        for page_id, _, text in rows
    ]
    actual = [
        (row.page_id, bytes(row.payload), row.record_type, row.refers_to)
        for row in captures_df.collect()
    ]
    assert_same_rows(actual, expected)

    warc_contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("warc/*.warc.gz")
    ]
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in warc_contents
    )
    assert b"".join(warc_contents).count(large_payload.encode()) == 1
    with pytest.raises(FileExistsError):
        write_archive(pages_df, path)


def test_find_captures_matches_urls_prefixes_and_domains_across_blocks(spark, tmp_path):
    hosts = (
        "example.org",
        "blog.example.org",
        "example.org:81",
        "example-two.org",
        "example.net",
    )
    urls = [
        f"http://{host}/{path}" for host in hosts for path in ("a", "a/1", "ab", "b")
    ]
    urls += ["https://www.example.org/a#again"] * 9
    path = str(tmp_path)
    pages_df = create_local_df(
        spark, [(page_id, url, "") for page_id, url in enumerate(urls)], PAGE_SCHEMA
    )
    write_archive(pages_df, path, block_lines=2, shard_lines=6)

    def find_page_ids(match_type: str, *query_urls: str) -> list[int]:
        requests_df = create_local_df(
            spark, [(url,) for url in query_urls], "url string"
        )
        return sorted(
            row.page_id
            for row in find_captures(requests_df, path, match_type).collect()
        )

    duplicate_url_ids = list(range(20, 29))
    assert find_page_ids(
        "exact", "example.org/a", "EXAMPLE.org/a", "example.org/c", "a.a", "z.z"
    ) == [0, *duplicate_url_ids]
    assert find_page_ids("prefix", "example.org/a", "example.org/a/") == [
        0,
        1,
        2,
        *duplicate_url_ids,
    ]
    assert find_page_ids("domain", "example.org") == [*range(12), *duplicate_url_ids]


def test_search_shard_reads_only_required_blocks(spark, tmp_path):
    rows = [(page_id, f"http://example.org/{page_id:02d}", "") for page_id in range(40)]
    write_archive(
        create_local_df(spark, rows, PAGE_SCHEMA), str(tmp_path), block_lines=4
    )
    (shard,) = tmp_path.glob("index/*.cdxj.gz")
    # Deliberately zero out the first half of the shard.
    shard_bytes = shard.read_bytes()
    shard.write_bytes(
        bytes(len(shard_bytes) // 2) + shard_bytes[len(shard_bytes) // 2 :]
    )
    (line,) = search_shard(str(shard.parent), shard.name, ["org,example)/33 "])
    assert '"page_id":33' in line


def test_select_content_nodes_finds_best_consistent_labeling():
    rng = random.Random(0)
    for _ in range(200):
        parents = [0, *(rng.randrange(node) for node in range(1, 8))]
        logits = [rng.uniform(-3, 3) for _ in parents]
        children = [[c for c in range(1, 8) if parents[c] == node] for node in range(8)]
        consistent_masks = [
            mask
            for mask in product([False, True], repeat=8)
            if all(
                mask[node] == any(mask[c] for c in child_ids)
                for node, child_ids in enumerate(children)
                if child_ids
            )
        ]
        assert tuple(select_content_nodes(parents, logits)) == max(
            consistent_masks, key=np.array(logits).dot
        )


valid_markup = [
    "<p>",
    "</p>",
    "<div class=ad>",
    "</div>",
    "<b>",
    "</b>",
    "<li>",
    "<td>",
    "<h1>",
    "</h2>",
]
malformed_markup = [
    "<script>",
    "</script>",
    "<!--",
    "<![x",
    "<![CDATA[",
    "<",
    ">",
    "&#99999999999;",
    "<a href",
    " ",
]


@given(
    st.lists(
        st.sampled_from(valid_markup + malformed_markup) | st.text(max_size=4),
        max_size=30,
    ).map("".join)
)
@settings(deadline=None)
def test_arbitrary_markup_parses_to_tree_with_finite_features(page):
    nodes = parse_page(page)
    assert all(node.parent < i for i, node in enumerate(nodes[1:], 1))
    assert np.isfinite(extract_node_features(DomForest([nodes]))[1]).all()


@pytest.mark.parametrize("n_unclosed", [0, 31, 5000])
def test_inline_end_tag_closes_element_despite_unclosed_children(n_unclosed):
    # Synthetic malformed markup.
    unclosed = "<font>" * n_unclosed
    nodes = parse_page(
        f"<p><span hidden>{unclosed}unseen</span>one <a href=/>{unclosed}link</a> two</p>"
        "<span hidden><div></span>still unseen</div></span>"
    )
    assert "".join(part for node in nodes for part in node.parts) == "one link two"
    assert sum(node.link_chars for node in nodes) == len("link")


@pytest.fixture(scope="module")
def extract(spark):
    model = fit_extractor(generate_layout_examples(spark))

    def extract_texts(pages: list[str | None]) -> list[str]:
        pages_df = create_local_df(spark, enumerate(pages), "at int, html string")
        return [
            " ".join(row.blocks)
            for row in sorted(extract_main_text(pages_df, model).collect())
        ]

    return extract_texts


def test_extracts_exact_article_text_from_sample_crawl(extract, sample_dir):
    pages = list(read_column_by_id(sample_dir, "pages", "html").values())
    articles = (
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] for page in pages
    )
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    assert extract(pages) == expected


def test_extracts_only_article_text_from_handwritten_sites(extract):
    first, second, third, noise = (prose(seed, 45, 45) for seed in range(4))
    pages = [
        path.read_text(encoding="utf-8").format(
            one=first, two=second, three=third, noise=noise
        )
        for path in sorted(Path(__file__).with_name("sites").glob("*.html"))
    ]
    assert (
        extract(pages)
        == [f"Fish & chips {first} Why? {second} cod haddock {third}"] * 4
    )


def make_pages_with_boilerplate_attrs(n_comments: int, n_words: int) -> dict[str, str]:
    """Map pages with boilerplate-like article classes and ids to their full article text."""
    first, second, third = (prose(seed, n_words, n_words) for seed in range(3))
    body = f"<h1>Fish and chips</h1><p>{first}</p><p>{second}</p>"
    css_classes = (
        "tag-social-media tag-cookies category-legal category-advertising has-comments"
    )
    sections = "".join(
        f'<section id="{name}"><h2>More to say</h2><p>{third}</p></section>'
        for name in ("legal-background", "in-popular-culture")
    )
    code = '<pre><code>fry(cod) <span class="hljs-comment"># until golden</span></code></pre>'
    articles = [
        f'<article class="post {css_class}">{body}</article>'
        for css_class in css_classes.split()
    ]
    articles += [f"<article>{body}{extra}</article>" for extra in ("", sections, code)]

    comment_divs = (
        f'<div class="comment"><p>{prose(50 + i, 45)}</p></div>'
        for i in range(n_comments)
    )
    comments = (
        f'<div id="comments"><h3>Comments</h3>{"".join(comment_divs)}</div>'
        * bool(n_comments)
    )
    menu = '<nav><a href="/">Home</a> <a href="/a">World</a></nav>'
    trailing_html = f'{comments}<aside class="sidebar"><p>{prose(9, 60)}</p></aside><footer>Plaice</footer>'
    return {
        menu + a + trailing_html: " ".join(re.sub("<[^>]*>", " ", a).split())
        for a in articles
    }


@pytest.mark.parametrize("n_comments", [0, 1, 8, 500])
def test_extracts_full_article_despite_boilerplate_attrs_and_comments(
    extract, n_comments
):
    pages = {
        **make_pages_with_boilerplate_attrs(n_comments, 12),
        **make_pages_with_boilerplate_attrs(n_comments, 35),
    }
    assert extract(list(pages)) == list(pages.values())


def test_boosted_tree_logits_match_traversal_on_raw_features():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(600, 5)).round(1)
    model = fit_boosted_trees(
        rows, (rows[:, 0] * rows[:, 1] > 0).astype(float), n_trees=8, depth=3
    )

    def get_leaf_value(tree, row) -> float:
        node = 0
        for features, split_bins in tree.levels:
            threshold = [*model.edges[features[node]], *[np.inf] * 32][split_bins[node]]
            node = 2 * node + (row[features[node]] > threshold)
        return tree.leaves[node]

    expected = [
        model.intercept + sum(get_leaf_value(tree, row) for tree in model.trees)
        for row in rows
    ]
    assert model.logits(rows) == pytest.approx(expected)


def test_extracted_text_matches_browser_rendering(extract):
    page = (
        "<article><h1>A&nbsp;&lt;b&gt;\n title</h1><p>un<b>bro</b>ken <i>two</i> <i>words</i>"
        "<script>'</p>'</script><!-- no --><span hidden>no</span>.<br>next&#x21;<p>last</article>"
    )
    long_text = prose(1, 40_000)
    nested_page = "<article>" + "<div>" * 3000 + f"<p>{prose(2, 20)}"
    long_page = "<article><p>" + long_text.replace("\n", "<p>")
    assert extract(
        [page, None, "", "<nav><a href=/>Home</a></nav>", nested_page, long_page]
    ) == [
        "A <b> title unbroken two words. next! last",
        *("", "", ""),
        prose(2, 20),
        long_text.replace("\n", " "),
    ]


def test_extraction_accuracy_on_held_out_layouts(extract):
    pages = [training_page(seed) for seed in range(50_000, 50_300)]
    expected_word_counts = [
        len(
            " ".join(
                "".join(node.parts) for node in parse_page(page) if node.label
            ).split()
        )
        for page in pages
    ]
    unlabeled_pages = [re.sub(' data-main="."', "", page) for page in pages]
    errors = [
        abs(len(text.split()) - n) / max(n, 10)
        for text, n in zip(extract(unlabeled_pages), expected_word_counts)
    ]
    assert np.mean(np.array(errors) < 0.1) > 0.85
