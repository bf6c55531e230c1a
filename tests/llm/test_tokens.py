"""Compare token counts, shards and SentencePiece output with the reference tokenizer libraries."""

from __future__ import annotations

import random
import zlib
from functools import reduce
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as schema
from tokenizers import Tokenizer, models, pre_tokenizers

from atrium.llm import jobs
from atrium.llm.arrays import RaggedArray
from atrium.llm.storage import tokenizer_file
from atrium.llm.tokens import maxplus
from atrium.llm.tokens.counts import add_token_counts, find_single_token_strings
from atrium.llm.tokens.encoding import Encoder
from atrium.llm.tokens.lattice import START, Lattice
from atrium.llm.tokens.packing import (
    ShardReader,
    required_bit_width,
    pack_ids,
    unpack_ids,
    write_shard,
)
from atrium.llm.tokens.pieces import decode_pieces, encode_pieces
from atrium.llm.tokens.shards import read_token_shards, write_token_shards
from atrium.sources.tables import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, read_column_by_id, documents, prose
from tests.support import collect_by_key, collect_rows

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"

text_fragments = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2009",
    "'s",
    "the",
    "ing",
    "é",
    "1",
    "!",
    "▁",
    "<|endoftext|>",
]
edge_case_text = st.lists(
    st.sampled_from(text_fragments) | st.text(max_size=3), max_size=40
).map("".join)


def encode_with_reference(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @given(edge_case_text)
    @settings(deadline=None, max_examples=300)
    def check(text):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text.encode()]).values.tolist() == expected

    check()


def test_encoder_falls_back_to_full_text_when_merges_cross_spaces():
    tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
    assert Encoder(tokenizer.to_str()).encode([b"a a", b""]).as_lists().to_pylist() == [
        [2, 0],
        [],
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_token_counts_match_reference_on_edge_cases(spark, name):
    texts = [*EDGE_CASE_TEXTS, prose(1, 50_000)]
    count_rows = sorted(
        add_token_counts(documents(spark, texts), tokenizer_file(name)).collect()
    )
    assert [row.n_tokens for row in count_rows] == [
        len(ids) for ids in encode_with_reference(name, texts)
    ]
    assert [row.n_bytes for row in count_rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert 0 < count_rows[-1].n_whole < count_rows[-1].n_tokens


def test_unreachable_vocab_entry_is_not_counted_as_single_token(spark, tmp_path):
    vocab = {token: i for i, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])}
    tokenizer = Tokenizer(models.BPE(vocab, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(path := str(tmp_path / "tiny.json"))
    assert find_single_token_strings(tokenizer) == set(vocab) - {"abc"}
    counts_df = add_token_counts(documents(spark, ["abc bc"]), path)
    assert collect_rows(counts_df.select("n_tokens", "n_whole")) == [(3, 1)]


@pytest.mark.parametrize("bits", range(1, 32))
def test_bit_packing_is_little_endian_and_round_trips(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 130 + bits), 2**bits - 1
    )
    packed_int = sum(int(value) << i * bits for i, value in enumerate(ids))
    assert pack_ids(ids, bits) == packed_int.to_bytes(
        (len(ids) * bits + 7) // 8, "little"
    )
    assert unpack_ids(pack_ids(ids, bits), bits, len(ids)).tolist() == ids.tolist()
    assert required_bit_width(2**bits) == bits == required_bit_width(2**bits + 1) - 1
    with pytest.raises(ValueError, match="do not fit"):
        pack_ids(ids + 1, bits)


def test_shard_range_reads_access_only_overlapping_blocks():
    ids = np.arange(100, dtype=np.int32)
    sink = pa.BufferOutputStream()
    write_shard(
        sink, [(pa.array([None, 7]), RaggedArray(ids, np.array([0, 40, 100])))], 7, 16
    )
    shard_bytes = sink.getvalue().to_pybytes()
    shard = ShardReader(pa.BufferReader(shard_bytes))
    assert shard.doc_ids.to_pylist() == [None, 7]
    for start, stop in product(range(0, 101, 4), repeat=2):
        if start <= stop:
            assert shard.read(start, stop).tolist() == ids[start:stop].tolist()

    # Deliberately corrupt the first byte.
    corrupt_shard = ShardReader(pa.BufferReader(b"\xff" + shard_bytes[1:]))
    assert corrupt_shard.read(16, 100).tolist() == ids[16:].tolist()
    with pytest.raises(ValueError, match="Block 0"):
        corrupt_shard.read(15, 17)
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(shard_bytes[:-1]))


def test_shards_store_documents_in_id_order(spark, as_if_large, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 90_000) for seed in range(3)), "last"]
    path = str(tmp_path / "with space")
    tokenizer_path = tokenizer_file(BYTE_BPE)
    docs_df = documents(spark, texts).selectExpr(
        "nullif(doc_id - 5, -5) AS doc_id", "text"
    )
    manifest_df = write_token_shards(
        docs_df, tokenizer_path, path, 50256, shard_tokens=1, block_size=1000
    )

    ids = [token_ids + [50256] for token_ids in encode_with_reference(BYTE_BPE, texts)]
    expected = list(
        zip([None, *range(-4, 99)], accumulate(map(len, ids), initial=0), ids)
    )
    # Simulate a failed task attempt, which leaves a file that is not listed in the manifest.
    Path(path, "shards", "orphan.tok").write_bytes(b"half a shard")
    assert manifest_df.count() >= 4
    assert collect_rows(read_token_shards(spark, path).orderBy("start")) == expected
    assert (
        collect_rows(read_token_shards(spark, path, (-4, 2)).orderBy("start"))
        == expected[1:8]
    )
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, tokenizer_path, path, 50256)


def test_token_jobs_match_reference_on_sample_corpus(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(read_column_by_id(sample_dir, "documents", "text").items())
    )
    ids = [
        np.array([*token_ids, 0], "<u4")
        for token_ids in encode_with_reference(BYTE_BPE, texts)
    ]
    starts = accumulate(map(len, ids), initial=0)
    assert sorted(collect_rows(jobs.packed_tokens(spark, sample_dir))) == list(
        zip(doc_ids, starts, map(len, ids), map(zlib.crc32, ids))
    )

    count_rows = sorted(jobs.token_counts(spark, sample_dir).collect())
    lengths = map(len, encode_with_reference(WORD_BPE, texts))
    assert [(row.n_tokens, row.over_limit) for row in count_rows] == [
        (n, n > 2048) for n in lengths
    ]

    encoded_rows = sorted(jobs.sentence_pieces(spark, sample_dir).collect())
    processor = SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    assert [row.piece_ids for row in encoded_rows] == processor.encode(list(texts))
    assert all(row.restored for row in encoded_rows)


def encode_in_chunks(lattice: Lattice, text: str, chunk_size: int) -> list[int]:
    chunks = maxplus.split_into_chunks(
        lattice.normalize(text.encode()), chunk_size, lattice.longest
    )
    states = maxplus.find_best_states(maxplus.transfer_matrices(lattice, chunks))
    chunk_texts = [
        maxplus.resolve_chunk_text(lattice, *args)
        for args in zip(chunks, states, states[1:])
    ]
    return lattice.encode(chunk_texts).values.tolist()


def test_chunked_encoding_matches_bpe_for_any_chunk_boundaries():
    model = Path(tokenizer_file(PIECES)).read_bytes()
    lattice = Lattice(model)
    processor = SentencePieceProcessor(model_proto=model)
    long_runs = st.sampled_from(
        ["a" * 37, " " * 41, "-" * 50, "internationalization", "ab" * 20]
    )

    @given(
        st.lists(edge_case_text | long_runs, max_size=5).map("".join),
        st.integers(32, 70),
    )
    @settings(deadline=None, max_examples=150)
    def check(text, chunk_size):
        assert encode_in_chunks(lattice, text, chunk_size) == processor.encode(text)

    check()


@pytest.mark.parametrize("seed", range(8))
def test_chunked_encoding_matches_bpe_with_tied_and_unreachable_pieces(seed):
    rng = random.Random(seed)
    proto = schema.ModelProto()
    proto.trainer_spec.model_type = proto.trainer_spec.BPE
    proto.pieces.add(piece="<unk>", type=schema.ModelProto.SentencePiece.UNKNOWN)
    for length, probability in ((1, 1), (2, 0.6), (3, 0.4), (4, 0.2)):
        for letters in product("abc▁", repeat=length):
            if rng.random() < probability:
                proto.pieces.add(piece="".join(letters), score=-rng.randint(1, 6))
    model = proto.SerializeToString()
    lattice = Lattice(model)
    processor = SentencePieceProcessor(model_proto=model)
    for _ in range(15):
        text = "".join(rng.choices("aaabbbcc ?", k=rng.randint(0, 90)))
        assert encode_in_chunks(lattice, text, rng.randint(8, 20)) == processor.encode(
            text
        )


def test_lattice_paths_converge_frequently_in_text_without_spaces():
    model = Path(tokenizer_file(PIECES)).read_bytes()
    lattice = Lattice(model)
    text = "漢字かな交じり文には空白がないSpark2024年" * 500
    paths = lattice.forward([text], np.array([len(text)]), np.array([START]))
    assert np.diff(np.flatnonzero(paths.meet)).max() <= len("Spark")
    expected = SentencePieceProcessor(model_proto=model).encode(text)
    assert encode_in_chunks(lattice, text, 999) == expected


def test_chunked_encoding_matches_unigram_model_with_cross_word_pieces():
    rng, proto = random.Random(0), schema.ModelProto()
    proto.pieces.add(piece="<unk>", type=schema.ModelProto.SentencePiece.UNKNOWN)
    for length in (1, 2, 3):
        for letters in product("ab▁", repeat=length):
            proto.pieces.add(piece="".join(letters), score=-rng.randint(64, 640) / 64)
    model = proto.SerializeToString()
    lattice = Lattice(model)
    processor = SentencePieceProcessor(model_proto=model)
    for _ in range(60):
        text = "".join(rng.choices("aaabbb ??", k=rng.randint(0, 90)))
        actual = encode_in_chunks(lattice, text, rng.randint(6, 20))
        expected = processor.encode(text)
        # Ignore order, since paths with the same pieces in a different order have equal scores.
        assert sorted(actual) == sorted(expected)
        assert processor.decode(actual) == processor.decode(expected)


@pytest.mark.parametrize("n_matrices", [1, 2, 3, 6, 7])
def test_maxplus_scan_finds_maximum_weight_path(n_matrices):
    sizes = [1, *[3] * (n_matrices - 1), 1]
    matrices = [
        np.random.default_rng(i).random(shape)
        for i, shape in enumerate(zip(sizes, sizes[1:]))
    ]

    def path_weight(states) -> float:
        return sum(
            matrix[transition]
            for matrix, transition in zip(matrices, zip(states, states[1:]))
        )

    best_path = max(product(*map(range, sizes)), key=path_weight)
    assert maxplus.find_best_states(matrices) == list(best_path)
    assert reduce(maxplus.multiply, matrices)[0, 0] == pytest.approx(
        path_weight(best_path)
    )


def test_chunked_documents_match_reference_and_round_trip(spark, as_if_large):
    model_path = tokenizer_file(PIECES)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 3000),
        prose(1, 3000),
        prose(2, 900).replace(" ", ""),
    ]
    encoded_df = encode_pieces(documents(spark, texts), model_path, chunk_size=50)
    result = sorted(decode_pieces(encoded_df, model_path).collect())
    expected_texts = [text or "" for text in texts]
    assert [row.piece_ids for row in result] == SentencePieceProcessor(
        model_file=model_path
    ).encode(expected_texts)
    assert [row.decoded for row in result] == expected_texts


def test_decoding_arbitrary_ids_matches_reference(spark):
    model_path = tokenizer_file(PIECES)
    rng = random.Random(0)
    id_lists = [
        [rng.randrange(rng.choice([3, 300, 32000])) for _ in range(n % 9)]
        for n in range(300)
    ]
    rows = enumerate([*id_lists, None, [None, -1, 272, 32000]])
    decoded_df = decode_pieces(
        create_local_df(spark, rows, "at int, piece_ids array<int>"), model_path
    )
    processor = SentencePieceProcessor(model_file=model_path)
    assert collect_by_key(decoded_df, "at", "decoded") == dict(
        enumerate([*map(processor.decode, id_lists), "", "the"])
    )
