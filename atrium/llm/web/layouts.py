"""Synthetic labelled pages for training the extractor when no hand-labelled data is available.

Each page places filler text in a random mix of common site layouts and labels the article content.
Sites identify their components by HTML5 tags, by classes or ids, or not at all. Some names are
deliberately misleading: articles get topic classes, and section ids are derived from headings.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from atrium.llm.web.dom import LABEL_ATTRIBUTE
from atrium.llm.web.names import HINT_WORDS, LAYOUT_WORDS

_SEMANTIC_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}

# Phrases that often accompany each kind of boilerplate.
_PHRASES = {
    "footer": ("©", "All rights reserved.", "Privacy policy"),
    "notice": ("We use cookies.", "Please sign in."),
    "advert": ("Advertisement", "Sponsored"),
    "form": ("Subscribe to our newsletter", "Log in"),
    "comment": ("Comments", "Reply"),
    "teaser": ("Read more", "Share this"),
}

_MISLEADING_HINT_WORDS = [
    w for kind, words in HINT_WORDS.items() if kind != "content" for w in words.split()
]

# Hint words that are also ordinary headings.
_TOPICS = (
    "advertising branding cookies discussion feedback legal navigation search".split()
)


def training_page(seed: int) -> str:
    """Generate a labelled HTML page deterministically from ``seed``."""
    return _SyntheticSite(seed).page()


class _SyntheticSite(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.semantic_rate = self.choice([0, 0, 0.5, 1, 1])
        self.naming_rate = self.choice([0, 0.8, 1, 1, 1])
        self.stop_rate = self.choice([0, 0.05, 0.1, 0.1, 0.2])
        self.link_rate = self.choice([0, 0, 0.2, 0.6])
        self.id_rate = self.choice([0, 0, 0.2, 0.6])
        self.jargon_rate = self.choice([0, 0, 0.2, 0.7])
        self.misleading_rate = self.choice([0, 0.3, 0.8])

    def page(self) -> str:
        if self.chance(0.03):
            return self.element("div", self.body(), label=True)
        middle = [] if self.chance(0.04) else [self.article()]
        middle += self.some(0.3, self.teasers, self.advert, self.comments, self.form)
        if self.chance(0.5):
            middle = [
                self.wrapper("".join(self.some(0.2, self.menu, self.advert) + middle))
            ]
        for sidebar in self.some(0.3, self.sidebar, self.sidebar):
            middle.insert(self.choice([0, len(middle)]), sidebar)
        if self.chance(0.08):
            middle = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in middle),
                "</tr></table>",
            ]
        elif self.chance(0.4):
            middle = [self.wrapper("".join(middle))]
        top = self.some(0.25, self.notice) + self.some(0.7, self.header, self.menu)
        bottom = self.some(0.85, self.footer) + self.some(0.15, self.notice)
        page = "".join(top + self.some(0.35, self.advert) + middle + bottom)
        return self.wrapper(page) if self.chance(0.3) else page

    def article(self) -> str:
        header = "".join(
            self.some(0.85, self.title) + self.some(0.2, lambda: self.line("p", 2, 12))
        )
        if header and self.chance(0.2):
            header = self.part("header", header, label=True)
        body = self.body()
        if self.chance(0.4):
            body = self.part("content", body, label=True, semantic=False)
        trailing_parts = self.some(
            0.1, self.teasers, self.footer, self.comments, self.form
        )
        return self.part("content", header + body + "".join(trailing_parts), label=True)

    def title(self) -> str:
        return self.line("h1" if self.chance(0.9) else "h2", 1, 14)

    def body(self) -> str:
        max_words = self.choice([4, 20, 60, 120, 120, 400])
        tag = self.choice(["p", "p", "p", "p", "div", "br"])
        content_builders = (
            self.subheading,
            self.items,
            self.table,
            self.quotation,
            self.figure,
            self.code,
        )
        boilerplate_builders = (
            self.advert,
            self.advert,
            self.teasers,
            self.form,
            self.sidebar,
            self.notice,
        )
        blocks = []
        for _ in range(self.choice([1, 1, 2, 3, 4, 6, 9, 16])):
            text = self.prose(max_words)
            blocks.append(f"{text}<br><br>" if tag == "br" else self.element(tag, text))
            blocks += self.some(0.2, self.choice(content_builders)) + self.some(
                0.06, self.choice(boilerplate_builders)
            )
        if self.chance(0.3):
            tags = ("section", "section", "div")
            n_intro_blocks, section_size, tag = (
                self.randint(0, 2),
                self.randint(1, 4),
                self.choice(tags),
            )
            chunks = (
                "".join(blocks[i : i + section_size])
                for i in range(n_intro_blocks, len(blocks), section_size)
            )
            blocks[n_intro_blocks:] = [self.section(tag, chunk) for chunk in chunks]
        return "".join(blocks)

    def section(self, tag: str, inner_html: str) -> str:
        if self.chance(0.7):
            return self.element(
                tag, self.heading() + inner_html, self.slug(), attribute="id"
            )
        return self.element(tag, inner_html, self.slug(lone_rate=0), attribute="id")

    def subheading(self) -> str:
        return self.element("h2", self.words(1, 8), self.slug(), attribute="id")

    def slug(self, lone_rate: float = 0.15) -> str:
        """Return a heading-style id containing a misleading hint word, or an empty string."""
        if not self.chance(self.misleading_rate):
            return ""
        if self.chance(lone_rate):
            return self.choice(_TOPICS)
        return self.choice(["{}-lorem", "lorem-{}"]).format(
            self.choice(_MISLEADING_HINT_WORDS)
        )

    def code(self) -> str:
        def build_line() -> str:
            class_name = self.choice(
                ["comment", "token comment", "syntax-comment", "keyword"]
            )
            return f"{self.words(0, 6)} {self.element('span', self.words(1, 9), class_name)}\n"

        return self.element("pre", self.element("code", self.several(1, 3, build_line)))

    def prose(self, max_words: int) -> str:
        text = self.words(1, max_words)
        while self.chance(self.link_rate):
            text += f" {self.link(1, 4)} {self.words(1, max_words // 2)}"
        if self.chance(0.2):
            text += f" <b>{self.words(1, 5)}</b> {self.words(1, 9)}"
        if self.chance(0.03):
            text += " " + self.choice(self.choice(list(_PHRASES.values())))
        if self.chance(0.02):
            text += f' <span class="ad" {LABEL_ATTRIBUTE}="0">{self.words(2, 9)}</span>'
        return text

    def heading(self) -> str:
        return self.line(self.choice(["h2", "h3"]), 1, 8)

    def items(self) -> str:
        return self.element(
            "ul", self.several(2, 5, lambda: self.element("li", self.prose(16)))
        )

    def table(self) -> str:
        def build_row() -> str:
            return self.element("tr", self.several(2, 3, lambda: self.line("td", 1, 5)))

        return self.element("table", self.several(1, 3, build_row))

    def quotation(self) -> str:
        text = self.words(3, 50) if self.chance(0.5) else self.line("p", 3, 50)
        return self.element(self.choice(["blockquote", "pre"]), text)

    def figure(self) -> str:
        return self.element("figure", "<img>" + self.line("figcaption", 2, 16))

    def menu(self) -> str:
        return self.part("menu", self.links(1, 2))

    def header(self) -> str:
        site_name = self.link(1, 3) if self.chance(0.5) else self.words(1, 4)
        brand = self.element(self.choice(["div", "div", "h1", "p"]), site_name)
        optional_parts = self.some(
            0.35, lambda: self.line("p", 3, 14), self.menu, self.form
        )
        return self.part("header", brand + "".join(optional_parts))

    def footer(self) -> str:
        parts = self.some(0.4, lambda: self.links(1, 3), lambda: self.line("p", 5, 50))
        return self.part("footer", "".join([*parts, self.small_print("footer", 20)]))

    def sidebar(self) -> str:
        def build_widget() -> str:
            content = self.links(1, 8) if self.chance(0.6) else self.line("p", 5, 90)
            return self.element("div", "".join(self.some(0.7, self.heading)) + content)

        return self.part(
            "sidebar",
            self.several(1, 3, build_widget) + "".join(self.some(0.2, self.advert)),
        )

    def notice(self) -> str:
        button = "<button>OK</button>" * self.chance(0.6)
        return self.part("notice", self.small_print("notice", 50) + button)

    def advert(self) -> str:
        text = self.link(2, 14) if self.chance(0.4) else self.small_print("advert", 40)
        return self.part("advert", text)

    def form(self) -> str:
        fields = self.several(1, 2, lambda: f"<label>{self.words(1, 3)}</label><input>")
        return self.part(
            "form", self.small_print("form", 24) + fields + "<button>Send</button>"
        )

    def teasers(self) -> str:
        def build_card() -> str:
            text = self.element("h3", self.link(3, 9)) + self.line("p", 5, 30)
            return self.element(
                "article" if self.chance(self.semantic_rate / 2) else "div", text
            )

        entries = (
            self.links(1, 9) if self.chance(0.7) else self.several(2, 3, build_card)
        )
        return self.part(
            "teaser", self.small_print("teaser", 3) * self.chance(0.6) + entries
        )

    def comments(self) -> str:
        max_words = self.choice([15, 60, 150])
        tag = self.choice(["div", "div", "li", "article", ""])
        has_author = self.chance(0.7)
        use_hints = self.chance(0.6)

        def build_comment() -> str:
            author = (
                self.element("div", self.link(1, 2) + " " + self.words(1, 3))
                * has_author
            )
            text = self.several(1, 2, lambda: self.line("p", 2, max_words))
            if use_hints and self.chance(0.3):
                text = self.part("content", text, semantic=False)
            if use_hints:
                return self.part("comment", author + text)
            return self.element(tag, author + text) if tag else author + text

        max_comments = self.choice([3, 6, 6, 20])
        heading = self.element("h3", self.phrase("comment", 3)) * self.chance(0.7)
        return self.part(
            "comment", heading + self.several(1, max_comments, build_comment)
        )

    def part(
        self, kind: str, inner_html: str, label: bool = False, semantic: bool = True
    ) -> str:
        """Render a page component of the given kind using this site's markup conventions."""
        topic_classes = self.topics() if kind == "content" else ""
        if semantic and kind in _SEMANTIC_TAGS and self.chance(self.semantic_rate):
            return self.element(_SEMANTIC_TAGS[kind], inner_html, topic_classes, label)
        tag = self.choice(["div", "div", "section"])
        if not self.chance(self.naming_rate):
            return self.element(tag, inner_html, "box", label)
        name = self.choice(HINT_WORDS[kind].split())
        if self.chance(0.3):
            name += "-" + self.choice(LAYOUT_WORDS)
        if self.chance(self.jargon_rate):
            name = self.choice(["{}-lorem", "lorem-{}"]).format(name)
        if self.chance(self.id_rate) and not topic_classes:
            return self.element(tag, inner_html, name, label, "id")
        if self.chance(0.1):
            name += " " + self.choice(HINT_WORDS["content"].split())
        return self.element(tag, inner_html, f"{name} {topic_classes}", label)

    def topics(self) -> str:
        """Return zero or more misleading topic or state classes, such as ``has-comments``."""

        def build_class_name() -> str:
            return self.choice([" tag-{}", " has-{}", " {}-open"]).format(
                self.choice(_MISLEADING_HINT_WORDS)
            )

        return (
            self.several(1, 3, build_class_name)
            if self.chance(self.misleading_rate)
            else ""
        )

    def wrapper(self, inner_html: str) -> str:
        if self.chance(self.semantic_rate / 3):
            return self.element("main", inner_html, self.topics())
        if self.chance(0.03):
            return self.element("form", inner_html)
        class_names = [
            "row",
            "row",
            "page",
            "content",
            "main",
            "sidebar-right",
            "with-nav",
        ]
        class_name = (
            self.choice(class_names) + self.topics() if self.naming_rate else ""
        )
        return self.element("div", inner_html, class_name)

    def element(
        self,
        tag: str,
        inner_html: str,
        name: str = "",
        label: bool | None = None,
        attribute: str = "class",
    ) -> str:
        label_attr = "" if label is None else f' {LABEL_ATTRIBUTE}="{label:d}"'
        return f'<{tag} {attribute}="{name}"{label_attr}>{inner_html}</{tag}>'

    def links(self, min_words: int, max_words: int) -> str:
        if self.chance(0.3):
            return self.choice([" ", " | "]).join(
                self.link(min_words, max_words) for _ in range(4)
            )
        return self.element(
            "ul",
            self.several(2, 6, lambda: f"<li>{self.link(min_words, max_words)}</li>"),
        )

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.words(min_words, max_words)}</a>'

    def small_print(self, kind: str, max_words: int) -> str:
        text = self.phrase(kind, max_words)
        return self.element("p", text) if self.chance(0.5) else text

    def phrase(self, kind: str, max_words: int) -> str:
        return f"{self.choice(_PHRASES[kind])} " * self.chance(0.5) + self.words(
            1, max_words
        )

    def line(self, tag: str, min_words: int, max_words: int) -> str:
        return self.element(tag, self.words(min_words, max_words))

    def words(self, min_words: int, max_words: int) -> str:
        weights = (*[(1 - self.stop_rate) / 3] * 3, self.stop_rate)
        count = self.randint(min_words, max_words)
        return " ".join(
            self.choices(("et", "lorem", "adipiscing", "ipsum."), weights, k=count)
        )

    def several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(builder() for _ in range(self.randint(min_count, max_count)))

    def some(self, probability: float, *builders: Callable[[], str]) -> list[str]:
        return [builder() for builder in builders if self.chance(probability)]

    def chance(self, probability: float) -> bool:
        return self.random() < probability
