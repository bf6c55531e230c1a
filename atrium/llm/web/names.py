"""Content and boilerplate hints derived from an element's tag, classes, id and role.

The same word means different things in "comments-area", "has-comments" and "comments-on-the-law",
so hints are tracked separately by source and position, and the model learns how to weight each.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

# Keywords that indicate each kind of element, matched against tag names, classes, ids and roles.
HINT_WORDS = {
    "content": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination "
    "skip tabs toolbar topnav",
    "header": "brand branding hd hdr head header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer ft ftr imprint legal",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice "
    "notification overlay paywall popup",
    "advert": "ad ads adsbygoogle adslot advert advertisement advertising adverts banner promo "
    "promoted promotion sponsor sponsored",
    "form": "fieldset form login newsletter search signin signup subscribe subscription",
    "comment": "comment commentlist comments discussion disqus feedback replies reply respond "
    "responses",
    "teaser": "more popular recommended related share sharing social tags teaser trending",
}
HINT_BITS = {kind: 1 << i for i, kind in enumerate(HINT_WORDS)}
CONTENT_BIT = HINT_BITS["content"]

# Words that only describe an element's position or shape.
LAYOUT_WORDS = (
    "area articles bar block bottom box buttons col column container global holder inline inner "
    "item items left links list module outer page panel posts primary reader region right row "
    "secondary section site slot thread top unit user wrap wrapper"
).split()

_WORD_TO_HINT_BIT = {
    w: HINT_BITS[kind] for kind, words in HINT_WORDS.items() for w in words.split()
}
_KNOWN_WORDS = frozenset([*_WORD_TO_HINT_BIT, *LAYOUT_WORDS])
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Hints(NamedTuple):
    """Bitmasks of ``HINT_BITS``, split by where the hint word occurs.

    ``plain`` covers names made up only of hint and layout words. In any other name, a hint is
    recorded in ``first`` if it is the leading word and in ``later`` otherwise. ``by_id`` is the
    subset of those three masks that comes from the id attribute.
    """

    by_tag: int = 0
    plain: int = 0
    first: int = 0
    later: int = 0
    by_id: int = 0

    def all(self) -> int:
        return self.by_tag | self.plain | self.first | self.later


NO_HINTS = Hints()


def extract_hints(tag: str, attributes: Mapping[str, str | None]) -> Hints:
    if not attributes and tag not in _WORD_TO_HINT_BIT:
        return NO_HINTS
    plain = first = later = by_id = 0
    for attribute in ("id", "class", "role", "itemprop"):
        for name in (attributes.get(attribute) or "").split():
            words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
            is_plain = _KNOWN_WORDS.issuperset(words)
            for position, word in enumerate(words):
                hint_bit = _WORD_TO_HINT_BIT.get(word, 0)
                if is_plain:
                    plain |= hint_bit
                elif position:
                    later |= hint_bit
                else:
                    first |= hint_bit
        if attribute == "id":
            by_id = plain | first | later
    return Hints(_WORD_TO_HINT_BIT.get(tag, 0), plain, first, later, by_id)
