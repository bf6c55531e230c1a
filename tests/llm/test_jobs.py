"""Jobs match their SQL definitions, and operators and the pipeline handle edge-case inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from atrium.cli import discover_jobs, build_parser
from atrium.definitions import sql_definition
from atrium.llm.corpus import PIECE_MODEL, train_corpus_quality_model, read_corpus_table
from atrium.llm.dedup.jaccard import assign_duplicate_clusters
from atrium.llm.filters.classifier import score_quality
from atrium.llm.filters.decontamination import find_contamination
from atrium.llm.filters.line_rules import apply_quality_rules
from atrium.llm.lm.scoring import fit_and_score
from atrium.llm.storage import tokenizer_file
from atrium.llm.tokens.alignment import align_tokens, add_groups_hash
from atrium.llm.tokens.counts import add_token_counts
from atrium.llm.tokens.pieces import decode_pieces, encode_pieces
from atrium.llm.tokens.shards import read_token_shards, write_token_shards
from atrium.llm.web.archive import find_captures, read_captures, write_archive
from atrium.llm.web.main_text import (
    extract_main_text,
    fit_extractor,
    generate_layout_examples,
)
from atrium.session import run_concurrently
from atrium.sources.tables import create_local_df
from tests.llm.corpora import (
    make_near_duplicate,
    make_low_quality_text,
    prose,
    write_corpus,
)
from tests.support import assert_same_rows, run_sql

JOBS = discover_jobs(["llm"])

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "score kept clean_text n_words n_removed_words hit_words item_ids piece_ids n_pieces n_tokens "
    "document content host lines number row node id phase held_out digest payload blocks decoded "
    "_row _key _computed _document _removed _lookup__document _further alignment n_a key odd.name"
).split()


@pytest.fixture
def odd_rows(spark):
    """Documents with null and duplicate IDs, duplicate rows and conflicting extra columns."""
    rows = [
        (1, prose(1), "a"),
        (1, prose(1), "a"),
        (1, prose(2), None),
        (None, prose(3), "a"),
    ]
    docs = create_local_df(
        spark, [*rows, (None, None, None)], "doc_id bigint, text string, source string"
    )
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_corpus"])
@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if sql_definition(job)]
)
def test_job_matches_sql_definition(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    columns, expected = run_sql(data_dir, sql_definition(JOBS[name]))
    result = JOBS[name](spark, data_dir)
    assert result.columns == columns
    assert_same_rows(result, expected)


def test_empty_tables_give_empty_results(spark, empty_corpus):
    jobs = [*JOBS.values(), corpus_pipeline.run]
    assert not any(
        run_concurrently(spark, lambda job: job(spark, empty_corpus).collect(), jobs)
    )


def test_operators_preserve_row_count_and_unique_column_names(
    spark, odd_rows, awkward_corpus, tmp_path
):
    docs = odd_rows
    piece_model = tokenizer_file(PIECE_MODEL)
    word_tokenizer = tokenizer_file("word_bpe_49k.json")
    benchmark = read_corpus_table(spark, awkward_corpus, "benchmark")

    def round_trip_shards():
        write_token_shards(docs, word_tokenizer, f"{tmp_path}/shards", end_id=0)
        return read_token_shards(spark, f"{tmp_path}/shards")

    def round_trip_archive():
        write_archive(
            docs,
            path := f"{tmp_path}/warc",
            id_column="doc_id",
            url="source",
            html="text",
        )
        return read_captures(find_captures(docs, path, url="source"), path)

    operators = [
        round_trip_shards,
        round_trip_archive,
        lambda: score_quality(docs, train_corpus_quality_model(spark, awkward_corpus)),
        lambda: apply_quality_rules(docs),
        lambda: decode_pieces(
            encode_pieces(docs, piece_model, chunk_size=100), piece_model
        ),
        lambda: add_token_counts(docs, word_tokenizer),
        lambda: add_groups_hash(
            align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), piece_model)
        ),
        lambda: extract_main_text(
            docs, fit_extractor(generate_layout_examples(spark, 20)), html="text"
        ),
        lambda: assign_duplicate_clusters(docs),
        lambda: find_contamination(docs, benchmark, max_benchmark_bytes=300),
        lambda: fit_and_score(
            docs, F.lit(True), tokenizer_file("byte_bpe_50k.tiktoken")
        )[1],
    ]
    for rows in run_concurrently(
        spark, lambda operator: operator().collect(), operators
    ):
        assert len(rows) == 5
        assert len(set(rows[0].__fields__)) == len(rows[0])


def test_stages_pass_through_extra_columns(spark, odd_rows, awkward_corpus):
    def run_stage(stage) -> list:
        return stage(spark, odd_rows, awkward_corpus).collect()

    *filtered, encoded = run_concurrently(
        spark, run_stage, dict(corpus_pipeline.STAGES).values()
    )
    assert [sum(row.text is not None for row in rows) for rows in filtered] == [
        4,
        4,
        3,
        4,
    ]
    for row in (row for rows in filtered for row in rows):
        assert row.__fields__ == odd_rows.columns and set(row[3:]) == {"mine"}
    assert sorted(row.n_pieces > 0 for row in encoded) == [
        False,
        True,
        True,
        True,
        True,
    ]


def test_pipeline_removes_only_injected_bad_data(spark, tmp_path):
    clean_texts = {doc_id: prose(doc_id, 200) for doc_id in range(40)}
    texts = {
        **clean_texts,
        **{
            doc_id: f"{clean_texts[doc_id]}\nRead more on our site."
            for doc_id in range(10)
        },
        **{doc_id: make_low_quality_text(doc_id) for doc_id in range(100, 130)},
        200: prose(200, 9),
        **{doc_id: clean_texts[20] for doc_id in range(210, 230)},
        230: make_near_duplicate(clean_texts[21], 0, 2),
        240: f"{prose(240, 100)} {prose(900, 12)} {prose(241, 100)}",
        250: None,
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", "site", len(text or ""))
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id < 100)) for doc_id in texts if doc_id < 200],
        benchmark=[(1, prose(900, 12))],
    )
    processor = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    result = corpus_pipeline.run(spark, data_dir).select(
        "doc_id", "text", "n_chars", "piece_ids"
    )
    assert_same_rows(
        result,
        [(doc_id, t, len(t), processor.encode(t)) for doc_id, t in clean_texts.items()],
    )


def test_pipeline_keeps_one_intact_article_per_cluster_and_preserves_long_text(
    spark, tmp_path
):
    footer = "\nAll rights reserved."
    long_text = prose(7, 150_000)
    texts = {**{doc_id: prose(doc_id + 10, 300) for doc_id in range(40)}, 40: long_text}
    texts |= {doc_id: make_low_quality_text(doc_id) for doc_id in range(100, 130)}
    labels = [(doc_id, int(doc_id < 100)) for doc_id in texts]
    for size in (5, 6, 500):
        bylines = {1000 * size + i: f"By {prose(-i, 3)}" for i in range(size)}
        texts |= {
            doc_id: f"{byline}\n{prose(-size, 300)}"
            for doc_id, byline in bylines.items()
        }
    documents = [
        (doc_id, text + footer, "en", "site") for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, "x y")]
    )

    result = corpus_pipeline.run(spark, data_dir)
    expected = [(doc_id, texts[doc_id]) for doc_id in (*range(41), 5000, 6000, 500_000)]
    assert_same_rows(result.select("doc_id", "text"), expected)
    processor = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    assert result.where("doc_id = 40").first().piece_ids == processor.encode(long_text)


def test_jobs_are_exposed_as_cli_commands():
    options = build_parser(["llm"]).parse_args(
        ["token_counts", "data", "--max-tokens", "512"]
    )
    assert (options.job, options.max_tokens, len(JOBS)) == (
        JOBS["token_counts"],
        512,
        12,
    )
