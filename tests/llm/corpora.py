"""Small test corpora. All texts are synthetic, including the low-quality and malformed ones."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from atrium.sources.tables import create_local_df

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
    "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
    "embeddings": pa.schema(
        {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "  two  Spaces   and\ttabs\n\nand lines \n ",
    "nul\0inside \0 and at the end\0",
    "It's we'll THEY'RE 1234567890 3.14",
    "naïve café e\u0301 \u0301x ΟΔΟΣ İstanbul ß ﬁ",
    "no\u00a0 break\u2003 em\u3000\nwide\u0085 next\u180e x\x1c y",
    "漢字かな交じり文には空白がない" * 9,
    "🙂👩\u200d👩\u200d👧 ☃ 𝔘𝔫𝔦",
    "<|endoftext|> before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "x" * 23 + " " + "x" * 24 + " " + "x" * 25 + " " + "x" * 24 + "y",
    "a" * 700 + " " * 90 + "=" * 300,
]

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, -0.0, 0.0],
    [0.5],
    [0.5, -0.25, 0.125],
    [-0.001, 0.001, -3.0],
    [0.25, 0.25, 0.25, 0.25, 0.25, 0.25, 0.25, 0.25, 0.25, -0.75],
    [0.5, None, 0.5],
    [0.5, float("nan"), 0.5],
    [float("inf"), 0.5, 0.5],
    [0.5, 0.5, float("-inf")],
]

_SYLLABLES = (
    "th er on an re in ed nd ha at en es or nt ea ti st ou ly ing ble tion".split()
)
_FUNCTION_WORDS = "the of and to a in is it that was".split()


def prose(seed: int, n_words: int = 80, line_words: int = 25) -> str:
    """Generate sentence-like text; different seeds are very unlikely to share a passage."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    lines = (
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )
    return "\n".join(line.capitalize() + "." for line in lines)


def make_low_quality_text(seed: int) -> str:
    """Generate low-quality text with excess symbols, all caps or repeated words."""
    words = prose(seed, 40 + seed % 90).split()
    variants = (
        [w + "###" for w in words],
        [w.upper() + "!!" for w in words],
        words[:2] * 40,
    )
    return " ".join(variants[seed % 3])


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = "".join(rng.choices(_SYLLABLES, k=6))
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of texts, with ``doc_id`` starting at 0."""
    return create_local_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Read a column of a Parquet table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))
