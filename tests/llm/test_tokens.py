"""Tests that splitting, batching and caching text segments do not change the tokenization."""

import json
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stratafold.llm import tokens
from stratafold.llm.ragged import Ragged
from stratafold.llm.tokens import Encoder, Vocabulary, count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import sort_rows, get_physical_plan, rows_of

BYTE_BPE = "byte_bpe_50k.json"
TOKENIZER_FILES = [BYTE_BPE, "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"    \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u0301▁é東😀Σ{}.'-07\0",
    *("the", "New", "'s", "'ll", "{ }", "<|endoftext|>", "<s>", "</s>"),
]


@cache
def library(name):
    """Return a reference function that encodes a whole text with the tokenizer library."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name):
    return Encoder(Vocabulary.load(name))


def assert_matches_reference_tokenizer(name, texts):
    expected = [library(name)(text or "") for text in texts]
    batch = Ragged.of_texts(pa.array(["skipped", *texts], pa.string())[1:])
    assert [row.tolist() for row in encoder(name).ids(batch).rows()] == expected
    assert encoder(name).lengths(batch).tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_splitting_preserves_encoding_around_whitespace_and_special_tokens(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_text_larger_than_batch_and_cache_limits(name, monkeypatch):
    monkeypatch.setattr(tokens, "BATCH_BYTES", 300)
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 2000)
    assert_matches_reference_tokenizer(
        name, ["short", random_text(1, 2000), "x" * 1000, None]
    )


def test_rejects_tokenizer_that_crosses_word_boundaries(tmp_path):
    config = json.loads(Path(os.environ["TOKENIZER_DIR"], BYTE_BPE).read_text("utf-8"))
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "of the"},
        "content": "x",
    }
    (tmp_path / "phrases.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="more than the word"):
        Vocabulary.load("phrases.json", str(tmp_path))


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a <|endoftext|> b", random_text(2, 50_000)]),
        (3, "x"),
        (None, "y"),
    ]
    counts_df = count_tokens(documents(spark, rows), Vocabulary.load(BYTE_BPE))
    expected = [
        (doc_id, len((text or "").encode()), len(library(BYTE_BPE)(text or "")), "mine")
        for doc_id, text in rows
    ]
    assert rows_of(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "id")
    ) == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_tokens(documents(spark, []), Vocabulary.load(BYTE_BPE)).count() == 0
