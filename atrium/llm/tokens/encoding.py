"""Text encoding with a ``tokenizers`` vocabulary, using a cache to avoid re-encoding words."""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Sequence

from tokenizers import Tokenizer

from atrium.llm.arrays import RaggedArray
from atrium.llm.words import (
    WordCache,
    WordSpans,
    split_before_spaces,
    texts_as_single_words,
)

# Normalizer and pre-tokenizer steps that never operate across word boundaries.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
_WORD_SPLITTERS = (
    _BYTE_LEVEL,
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
)

# Matches a UTF-8 word of Latin-1 letters. Capture groups mirror the byte-level pre-tokenizer.
_LETTER = rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])"
_PUNCTUATION = rb"[!-&(-/:-@\[-`{-~]"
_PLAIN_WORD = re.compile(rb"(\n?)( ?%b+)(%b*)" % (_LETTER, _PUNCTUATION))
_WITHIN_PLAIN_WORD = re.compile(rb"%b*%b*" % (_LETTER, _PUNCTUATION))

# Byte-level vocabularies map spaces and non-printable bytes to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def token_to_bytes(token: str) -> bytes:
    """Convert a byte-level vocabulary token to its raw bytes."""
    return bytes(map(_BYTE_TO_UNICODE.index, token))


class Vocabulary:
    """Wraps a tokenizer, disabling truncation and padding and detecting safe split points."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._encodes_words_apart = _encodes_words_apart(config)
        self.splits_plain_words = self._encodes_words_apart and _splits_plain_words(
            config
        )

    def cut(self, texts: Sequence[bytes]) -> WordSpans:
        """Split texts into words if that is known to preserve the encoding, else keep them whole."""
        return (
            split_before_spaces(texts)
            if self._encodes_words_apart
            else texts_as_single_words(texts)
        )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode`` with ``add_special_tokens=False``."""

    def __init__(self, tokenizer_json: str):
        self._vocabulary = Vocabulary(tokenizer_json)
        self._cache = WordCache(self._encode_new)

    def encode(self, texts: Sequence[bytes]) -> RaggedArray:
        words = self._vocabulary.cut(texts)
        return self._cache.lookup(words).joined(words.offsets)

    def _encode_new(self, words: list[bytes]) -> RaggedArray:
        """Encode uncached words. Plain words go directly to the model, which halves their cost."""
        tokenizer = self._vocabulary.tokenizer
        tokenize = tokenizer.model.tokenize
        pre_token_cache = {b"": []}

        def encode_word(word: bytes) -> list[int]:
            plain_match = self._vocabulary.splits_plain_words and _PLAIN_WORD.fullmatch(
                word
            )
            if not plain_match:
                return tokenizer.encode(
                    word.decode(errors="replace"), add_special_tokens=False
                ).ids
            ids = []
            for pre_token in plain_match.groups():
                if pre_token not in pre_token_cache:
                    byte_level_text, _ = codecs.charmap_decode(
                        pre_token, "strict", _BYTE_TO_UNICODE
                    )
                    pre_token_cache[pre_token] = [
                        token.id for token in tokenize(byte_level_text)
                    ]
                ids += pre_token_cache[pre_token]
            return ids

        return RaggedArray.of([encode_word(word) for word in words])


def _splits_plain_words(config: dict) -> bool:
    added_tokens = (token["content"].encode() for token in config["added_tokens"])
    return (
        config["normalizer"] is None
        and _BYTE_LEVEL.items() <= config["pre_tokenizer"].items()
        and not any(map(_WITHIN_PLAIN_WORD.fullmatch, added_tokens))
    )


def _encodes_words_apart(config: dict) -> bool:
    def get_steps(section: str, sequence_key: str) -> list[dict]:
        return (
            config[section].get(sequence_key, [config[section]])
            if config[section]
            else []
        )

    def matches_any(step: dict, specs: Sequence[dict]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    first_pre_tokenizer = get_steps("pre_tokenizer", "pretokenizers")[:1]
    return (
        all(
            matches_any(step, _LOCAL_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and any(matches_any(step, _WORD_SPLITTERS) for step in first_pre_tokenizer)
        and not any(
            token["rstrip"] or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )
