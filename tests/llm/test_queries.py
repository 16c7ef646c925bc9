"""Tests for the predefined queries and the corpus pipeline, on sample and synthetic data."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stratafold.llm import queries
from stratafold.scratch import stage
from tests.llm.support import random_text, with_conflicting_columns
from tests.llm.test_personal_data import reference_spans
from tests.llm.test_tokens import BYTE_BPE, library
from tests.support import make_df, sort_rows, rows_of

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUERIES_WITH_SQL = ["text_duplicates", "embedding_duplicates", "benchmark_leaks"]
QUERIES_WITHOUT_SQL = [
    "quality_scores",
    "document_languages",
    "personal_data_spans",
    "url_verdicts",
]
QUERIES_WITHOUT_SQL += ["token_counts", "packed_pieces", "document_shards"]


@pytest.fixture(scope="module")
def result(spark, sample_folder):
    """Look up query results by name. Queries run concurrently, as one leaves most cores idle."""

    def run_query(name):
        return getattr(queries, name)(spark, sample_folder).toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {
            name: pool.submit(run_query, name)
            for name in QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL
        }
        yield lambda name: futures[name].result()


@pytest.fixture(scope="module")
def docs(sample_folder):
    rows = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql(result, sample_folder, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "benchmark"):
        connection.read_parquet(f"{sample_folder}/{table}.parquet").create_view(table)
    expected = connection.sql(queries.get_query_sql(name))
    assert result(name).column_names == expected.columns
    assert rows_of(result(name)) == sort_rows(expected.fetchall())


def test_language_accuracy_on_held_out_documents(result, docs):
    rows = rows_of(result("document_languages"))
    assert [row[:2] for row in rows] == sort_rows((n, is_held_out(n)) for n in docs)
    assert (
        np.mean([lang == docs[n]["lang"] for n, held_out, lang, *_ in rows if held_out])
        > 0.97
    )


def test_quality_accuracy_on_held_out_documents(result, docs, sample_folder):
    labels = dict(
        rows_of(pq.read_table(f"{sample_folder}/labels.parquet").select([0, 1]))
    )
    rows = rows_of(result("quality_scores"))
    assert [row[:2] for row in rows] == sort_rows((n, is_held_out(n)) for n in docs)
    assert all(predicted == (score >= 0.3) for *_, score, predicted in rows)
    is_correct = [
        predicted == labels[n]
        for n, held_out, _, predicted in rows
        if held_out and n in labels
    ]
    assert np.mean(is_correct) > 0.95


def test_pii_spans_hashes_and_counts_match_reference(result, docs):
    rows = result("personal_data_spans").to_pylist()
    assert sorted(row["doc_id"] for row in rows) == sorted(docs)
    for row in rows:
        spans = reference_spans(docs[row["doc_id"]]["text"])
        span_strings = ["{kind}:{start}:{end}".format(**span) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row["spans"].split(","))
        kind_counts = Counter(span["kind"] for span in spans)
        assert all(
            row[f"n_{kind}"] == kind_counts[kind]
            for kind in ("email", "ip", "card", "phone")
        )


def test_token_counts_packing_and_shards_cover_every_document(result, docs):
    token_ids = {n: library(BYTE_BPE)(doc["text"]) for n, doc in docs.items()}
    byte_sizes = {n: len(doc["text"].encode()) for n, doc in docs.items()}
    expected_counts = [
        (n, byte_sizes[n], len(ids), len(ids) > 1024) for n, ids in token_ids.items()
    ]
    assert rows_of(result("token_counts")) == sort_rows(expected_counts)
    assert [row[:2] for row in rows_of(result("document_shards"))] == sort_rows(
        byte_sizes.items()
    )

    seq_lengths = Counter()
    for row in result("packed_pieces").to_pylist():
        piece = [*token_ids[row["doc_id"]], 2][
            row["start"] : row["start"] + row["length"]
        ]
        assert row["ids_crc32"] == zlib.crc32(np.array(piece, "<u4").tobytes())
        seq_lengths[row["sequence_id"]] += row["length"]
    assert seq_lengths.total() == sum(len(ids) + 1 for ids in token_ids.values())
    assert max(
        seq_lengths.values()
    ) <= 1024 and seq_lengths.total() > 0.99 * 1024 * len(seq_lengths)


def test_every_page_gets_verdict_from_at_most_one_rule_type(result, sample_folder):
    rows = result("url_verdicts").to_pylist()
    assert len(rows) == pq.read_metadata(f"{sample_folder}/pages.parquet").num_rows
    assert {row["verdict"] for row in rows if row["mined_rule"]} == {"allow", "block"}
    assert not [row for row in rows if row["rule"] and row["mined_rule"]]


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # The texts and the email address are synthetic.
    benchmark_text = random_text("item", 20)
    original = random_text("original", 200)
    texts = {n: random_text(n, 100) for n in range(10)} | {
        10: original,
        11: random_text("long", 20_000),
    }
    texts |= {12: f"{random_text(12, 30)} ann@mail.test"}
    texts |= {20: None, 21: "", 22: "12 34", 23: "東京の天気"}
    texts |= {
        30: original,
        31: original + " more",
        40: f"{random_text(40, 500)} {benchmark_text}",
    }
    languages = dict.fromkeys(texts, "xx") | {0: None, 23: None}
    rows = [(n, text, languages[n], None, len(text or "")) for n, text in texts.items()]
    df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[1], (None, *rows[2][1:])])
    )
    make_df(spark, "item_id bigint, text string", [(0, benchmark_text)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    expected_ids, dtypes = {*texts, None}, df.dtypes
    dropped_ids_by_stage = [{20, 21, 22, 23}, {30, 31, None}, {40}, set()]
    for (_, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage
    ):
        df, expected_ids = stage(
            transform(spark, df, str(tmp_path))
        ), expected_ids.difference(dropped_ids)
        assert df.dtypes == dtypes
        assert set(rows_of(df.select("doc_id", "spans"))) == {
            (n, "mine") for n in expected_ids
        }
    texts[12] = f"{random_text(12, 30)} [EMAIL]"
    cleaned_rows = rows_of(df.select("doc_id", "text", "n_chars"))
    assert cleaned_rows == sort_rows((n, texts[n], len(texts[n])) for n in expected_ids)

    token_ids = {n: [] for n in expected_ids}
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, df, str(tmp_path))
    for piece in sorted(pieces_df.collect(), key=lambda row: row.start):
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert token_ids == {n: [*library(BYTE_BPE)(texts[n]), 2] for n in expected_ids}


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, "item_id bigint, text string", []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
