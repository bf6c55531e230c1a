"""Jobs that run the corpus operators on the Parquet tables in a data directory.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.llm.corpus import (
    MIN_QUALITY,
    PIECE_MODEL,
    fold,
    is_quality_holdout,
    train_corpus_quality_model,
    read_corpus_table,
)
from atrium.llm.dedup.jaccard import assign_duplicate_clusters
from atrium.llm.filters.classifier import score_quality
from atrium.llm.filters.decontamination import find_contamination
from atrium.llm.filters.line_rules import apply_quality_rules
from atrium.llm.lm.scoring import fit_and_score
from atrium.llm.search.sliced_index import build_index, search_index
from atrium.llm.storage import tokenizer_file
from atrium.llm.tokens.alignment import align_tokens, add_groups_hash
from atrium.llm.tokens.counts import add_token_counts
from atrium.llm.tokens.links import count_links, score_links
from atrium.llm.tokens.pieces import decode_pieces, encode_pieces
from atrium.llm.tokens.shards import read_token_shards, write_token_shards
from atrium.llm.web.archive import find_captures, read_captures, write_archive
from atrium.llm.web.main_text import (
    extract_main_text,
    fit_extractor,
    generate_layout_examples,
)
from atrium.sources.workspace import JobOutputs, materialize


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with an additive model trained on two thirds of the labels.

    The remaining third is flagged ``held_out`` for evaluation.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, train_corpus_quality_model(spark, data_dir)).select(
        "doc_id",
        is_quality_holdout().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
        "weakest_term",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as kept or rejected by length, repetition and per-source boilerplate rules."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_removed_lines", "n_removed_words"),
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write bit-packed token shards, then read back each document's offset, length and checksum."""
    path = JobOutputs(spark, data_dir, out_dir).path("processed", "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_shards(
        docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), path, end_id=0
    )
    return read_token_shards(spark, path, as_bytes=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and report whether its text round-trips."""
    model_path = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_pieces(
        docs.withColumn("digest", F.expr("md5(coalesce(text, ''))")), model_path
    )
    return decode_pieces(encoded, model_path).selectExpr(
        "doc_id",
        "bigint(size(piece_ids)) AS n_pieces",
        "piece_ids",
        "md5(decoded) = digest AS restored",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag documents over the ``max_tokens`` context length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    with_counts = add_token_counts(
        docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    )
    over_limit = (F.col("n_tokens") > max_tokens).alias("over_limit")
    return with_counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole")


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to an indexed WARC archive, then look up each by URL and return its metadata."""
    path = JobOutputs(spark, data_dir, out_dir).path("processed", "archive")
    pages = read_corpus_table(spark, data_dir, "pages")
    write_archive(pages, path)
    return read_captures(find_captures(pages, path), path).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing navigation, ads, comments and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    articles = extract_main_text(pages, fit_extractor(generate_layout_examples(spark)))
    article_texts = articles.select(
        "page_id", "url", F.array_join("blocks", " ").alias("text")
    )
    return article_texts.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (five-word shingle Jaccard >= 0.8) and count their matches."""
    return assign_duplicate_clusters(read_corpus_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination by word 10-gram overlap."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(*tables).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Train a self-attention model on six of seven folds and score all documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    ranks_path = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    model, scores = fit_and_score(docs, fold(7) == 2, ranks_path)
    train_tokens = F.lit(model.counts.n_tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_subwords",
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for every 50th embedding, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(build_index(embeddings), embeddings.where("vec_id % 50 = 0"), k)


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score links by corpus frequency."""
    tokenizer_paths = (
        tokenizer_file(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", PIECE_MODEL)
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    with_row_ids = docs.select(
        "doc_id", "text", F.monotonically_increasing_id().alias("row")
    )
    aligned = materialize(align_tokens(with_row_ids, *tokenizer_paths).drop("text"))
    scores = score_links(aligned, materialize(count_links(aligned)), key="row")
    with_hashes = add_groups_hash(aligned).drop("alignment")
    return with_hashes.join(scores, "row").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
