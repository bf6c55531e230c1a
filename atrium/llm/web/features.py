"""Per-node features for main text extraction: subtree statistics, hints, position and siblings."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np

from atrium.llm.arrays import get_lengths, lengths_to_offsets, offsets_to_segment_ids
from atrium.llm.web.dom import INLINE_TAGS, Node
from atrium.llm.web.names import CONTENT_BIT, HINT_BITS, Hints

# Tags grouped by their structural role in a document.
TAG_GROUPS = (
    ("p",),
    ("h1",),
    ("h2", "h3", "h4", "h5", "h6"),
    ("ul", "ol", "dl", "li", "dt", "dd"),
    ("table", "thead", "tbody", "tr", "td", "th", "caption"),
    ("blockquote", "figure", "figcaption"),
    ("pre",),
    ("section",),
    ("article", "main"),
    tuple(INLINE_TAGS),
)

# Phrases typical of site boilerplate.
_BOILERPLATE_PATTERN = re.compile(
    "©|all rights reserved|cookies|privacy policy|terms of|sign up|sign in|log in|subscribe|"
    "newsletter|advertisement|sponsored|read more|share this|comments|reply"
)
_TAG_TO_GROUP = {
    tag: group_id for group_id, tags in enumerate(TAG_GROUPS) for tag in tags
}


class DomForest:
    """DOM nodes of several pages, flattened in preorder so each subtree is a contiguous range."""

    def __init__(self, pages: Sequence[list[Node]]):
        self.nodes = [node for page in pages for node in page]
        self.offsets = lengths_to_offsets(get_lengths(pages))
        self.index = np.arange(len(self.nodes))
        self.root = self.offsets[offsets_to_segment_ids(self.offsets)]
        self.parent = self.root + self.column("parent")
        ends = (self.index + 1).tolist()
        parents = self.parent.tolist()
        for node in reversed(range(len(ends))):
            ends[parents[node]] = max(ends[parents[node]], ends[node])
        self.end = np.array(ends)

    def column(self, attribute: str) -> np.ndarray:
        return np.array([getattr(node, attribute) for node in self.nodes])

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def summing_within(
        self, region_ids: np.ndarray
    ) -> Callable[[Sequence], np.ndarray]:
        """Return a ``subtree_sum`` that only counts nodes in the subtree root's region."""
        keys = region_ids * len(region_ids) + self.index
        order = np.argsort(keys)
        starts, ends = keys[order].searchsorted([keys, keys + self.end - self.index])

        def sum_within_region(values: Sequence) -> np.ndarray:
            prefix_sums = lengths_to_offsets(np.asarray(values)[order])
            return prefix_sums[ends] - prefix_sums[starts]

        return sum_within_region

    def children_sum(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * (self.index != self.root), len(values))

    def path_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        exit_sums = np.bincount(self.end, values, len(values) + 1)[:-1]
        return np.cumsum(values - exit_sums)

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to the root."""
        ancestors = np.where(mask, self.index, self.parent)
        while ((next_ancestors := ancestors[ancestors]) != ancestors).any():
            ancestors = next_ancestors
        return ancestors

    def holds(self, ancestor: np.ndarray, descendant: np.ndarray) -> np.ndarray:
        return (ancestor <= descendant) & (descendant < self.end[ancestor])

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the highest-scoring node of its page. Ties go to the first."""
        return np.lexsort((-scores, self.root))[self.root]

    def neighbours(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and next sibling among the nodes in ``mask``, or -1 if none."""
        indices = np.flatnonzero(mask & (self.index != self.root))
        indices = indices[np.argsort(self.parent[indices], kind="stable")]
        same_parent = self.parent[indices[1:]] == self.parent[indices[:-1]]
        left = indices[:-1][same_parent]
        right = indices[1:][same_parent]
        prev_sibling, next_sibling = np.full((2, len(mask)), -1)
        prev_sibling[right], next_sibling[left] = left, right
        return prev_sibling, next_sibling


def extract_node_features(forest: DomForest) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the nodes that contain text, and a feature row for each.

    An aside is an element that has a boilerplate (non-content) hint and contains no title. Hints
    can be misleading, so the model decides how far to trust them. Sizes are normalized by the
    page's text outside asides, and an element's statistics exclude the asides nested in it. This
    keeps an article's features independent of how many comments or teasers surround it.
    """
    index = forest.index
    parent = forest.parent
    root = forest.root
    texts = [" ".join("".join(node.parts).split()) for node in forest.nodes]
    own_chars = get_lengths(texts)
    hints = Hints(*forest.column("hints").T)
    own_link_chars = np.minimum(forest.column("link_chars"), own_chars)
    is_text_run = np.array([not node.tag for node in forest.nodes])
    tag_groups = np.array([_TAG_TO_GROUP.get(node.tag, -1) for node in forest.nodes])
    is_title = tag_groups == _TAG_TO_GROUP["h1"]
    total_chars = forest.subtree_sum(own_chars)
    has_title = forest.subtree_sum(is_title) > 0

    explicit_hints = hints.by_tag | hints.plain
    has_content_hint = hints.all() & CONTENT_BIT > 0
    has_boilerplate_hint = hints.all() & ~CONTENT_BIT > 0
    is_aside = has_boilerplate_hint & ~has_title
    aside_root = forest.nearest(is_aside)
    content_root = forest.nearest(has_content_hint)
    boilerplate_root = forest.nearest(has_boilerplate_hint)
    in_aside = aside_root != root
    region_sum = forest.summing_within(aside_root)

    chars, n_runs, n_controls = map(
        region_sum, (own_chars, is_text_run, forest.column("n_controls"))
    )
    char_share = _safe_ratio(chars, chars[root])
    link_density = _safe_ratio(region_sum(own_link_chars), chars)
    n_punctuation = region_sum([text.count(".") + text.count(",") for text in texts])
    n_boilerplate = region_sum(
        [
            0 < len(t) < 300 and bool(_BOILERPLATE_PATTERN.search(t.lower()))
            for t in texts
        ]
    )
    n_tags, n_content_hints = map(
        region_sum, (forest.column("n_inline") + ~is_text_run, has_content_hint)
    )
    n_headings, n_paragraphs = (
        region_sum(tag_groups == _TAG_TO_GROUP[tag]) for tag in ("h2", "p")
    )

    # The body is the node where non-link text is concentrated; the article root is the smallest
    # subtree that contains both the body and a title.
    non_link_chars = forest.children_sum(
        (own_chars - own_link_chars) * np.where(in_aside, 1e-9, 1)
    )
    body_score = non_link_chars + forest.children_sum(non_link_chars * (n_runs <= 2))
    body = forest.best_of_page(
        body_score * (1 + has_title) * (1 + (content_root != root))
    )
    article_root = forest.nearest(has_title)[body]
    titled_ancestor = forest.nearest(has_title)
    cum_titles = np.cumsum(is_title)

    depth = forest.path_sum(np.ones(len(index)))
    wrapper = forest.nearest((total_chars < total_chars[parent]) | (index == root))
    container = parent[wrapper]
    prev_sibling, next_sibling = (
        sibling[wrapper] for sibling in forest.neighbours(total_chars > 0)
    )
    n_siblings = forest.children_sum(total_chars > 0)[container]
    chars_before = lengths_to_offsets(own_chars * ~in_aside)[:-1]
    block_group = tag_groups[np.where(is_text_run, parent, index)]
    matches_sibling = [
        (sibling >= 0) & (tag_groups[sibling] == tag_groups[wrapper])
        for sibling in (prev_sibling, next_sibling)
    ]
    boilerplate_features = (
        *(bits & ~CONTENT_BIT > 0 for bits in hints),
        *(
            char_share,
            has_title,
            link_density,
            _safe_ratio(n_boilerplate, n_runs),
            n_controls,
            has_content_hint,
        ),
        *(
            n_headings,
            n_paragraphs,
            tag_groups == _TAG_TO_GROUP["section"],
            matches_sibling[0] | matches_sibling[1],
        ),
    )

    columns = [
        # Node and subtree statistics.
        is_text_run,
        *(block_group == group_id for group_id in range(len(TAG_GROUPS))),
        *(
            chars,
            char_share,
            link_density,
            n_runs,
            n_controls,
            has_title,
            n_content_hints > 0,
        ),
        *(
            _safe_ratio(chars, n_runs),
            _safe_ratio(chars, n_tags),
            _safe_ratio(n_punctuation, chars),
            _safe_ratio(n_boilerplate, n_runs),
        ),
        # Hints on the node and its ancestors.
        *(
            forest.path_sum((hints.all() & bit > 0) & is_aside)
            for bit in HINT_BITS.values()
        ),
        *(
            forest.path_sum((bits & ~CONTENT_BIT > 0) & is_aside)
            for bits in (
                explicit_hints,
                explicit_hints & ~hints.by_id,
                hints.all() & ~hints.by_id,
            )
        ),
        *(is_aside, has_content_hint, in_aside, aside_root >= content_root),
        (explicit_hints & CONTENT_BIT > 0)[content_root],
        *(
            np.where(boilerplate_root != root, values[boilerplate_root], -1)
            for values in boilerplate_features
        ),
        (hints.all() & HINT_BITS["header"] > 0)[boilerplate_root],
        *(
            np.where(content_root != root, values[content_root], -1)
            for values in (char_share, has_title)
        ),
        *(
            forest.path_sum(tag_groups == _TAG_TO_GROUP[tag])
            for tag in ("pre", "article")
        ),
        # Position in the page.
        *(
            depth,
            depth - depth[body],
            _safe_ratio(chars_before - chars_before[root], chars[root]),
        ),
        *(
            forest.holds(body, index),
            forest.holds(index, body),
            forest.holds(article_root, index),
        ),
        *(
            in_aside & forest.holds(aside_root, body),
            in_aside & forest.holds(article_root, aside_root),
        ),
        *(
            forest.holds(content_root, body) & (content_root != root),
            article_root == root,
            index > body,
        ),
        *(cum_titles > cum_titles[root], cum_titles[forest.end[root] - 1] - cum_titles),
        *(has_title[root], n_content_hints[root] > 0, in_aside[body], char_share[body]),
        forest.children_sum(has_title * n_paragraphs)[titled_ancestor],
        # Parent and sibling context.
        *(
            char_share[container],
            link_density[container],
            has_title[container],
            n_controls[container],
        ),
        *(
            _safe_ratio(n_boilerplate, n_runs)[container],
            link_density[parent[container]],
            char_share[parent[container]],
        ),
        *(
            n_siblings,
            _safe_ratio(chars * n_siblings, chars[container]),
            container == body,
            matches_sibling[0],
        ),
        *(
            np.where(sibling >= 0, values[sibling], -1)
            for sibling in (prev_sibling, next_sibling)
            for values in (chars * ~is_aside, link_density)
        ),
    ]
    nonempty_indices = np.flatnonzero(total_chars > 0)
    return (
        nonempty_indices,
        np.array([column[nonempty_indices] for column in columns], np.float32).T,
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
