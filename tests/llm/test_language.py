"""Test code lengths against a reference PPM coder, and language identification on unseen text."""

import math
import re
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest

from stratafold.llm import language
from stratafold.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, rows_of

NGRAM_ORDER = 3
ALPHABETS = {"aa": "abcdeé", "bb": "cdefgü"}
TRAINING_DATA = [
    (lang, random_text(seed, 60, ALPHABETS[lang]))
    for lang in ALPHABETS
    for seed in range(8)
]


@pytest.fixture(scope="module")
def labelled(spark):
    invalid_rows = [(None, "zzz"), ("aa", None), ("cc", ""), ("cc", "123")]
    return with_conflicting_columns(
        make_df(spark, "lang string, text string", TRAINING_DATA + invalid_rows)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, NGRAM_ORDER)


def contexts_and_bytes(text):
    data = b"\xff" * NGRAM_ORDER + re.sub(
        rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode()
    )
    return [
        (data[pos - NGRAM_ORDER : pos], data[pos])
        for pos in range(NGRAM_ORDER, len(data))
    ]


def reference_bits(lang, text):
    next_byte_counts = defaultdict(Counter)
    examples = (
        contexts_and_bytes(example) for label, example in TRAINING_DATA if label == lang
    )
    for context, byte in chain(*examples):
        for start in range(NGRAM_ORDER + 1):
            next_byte_counts[context[start:]][byte] += 1
    bits = 0
    for context, byte in contexts_and_bytes(text):
        excluded = set()
        for counts in filter(
            None,
            (next_byte_counts[context[start:]] for start in range(NGRAM_ORDER + 1)),
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("window", [40, 1 << 20])
def test_code_lengths_match_reference_coder(model, monkeypatch, window):
    monkeypatch.setattr(language, "_WINDOW_BYTES", window)
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "ABC, déé!  cab",
        random_text(99, 80, "abcdefg"),
    ]
    bits, byte_counts = model.code_lengths(pa.array(texts))
    assert list(model.trees) == list(ALPHABETS)
    assert np.allclose(
        bits, [[reference_bits(lang, text) for lang in ALPHABETS] for text in texts]
    )
    assert byte_counts.tolist() == [len(contexts_and_bytes(text)) for text in texts]


def test_probabilities_sum_to_one_after_pruning(labelled, model):
    pruned_model = train_language_model(labelled, NGRAM_ORDER, max_nodes=300)
    assert 0 < sum(len(tree.keys) for tree in pruned_model.trees.values()) <= 300
    for tree in (*pruned_model.trees.values(), *model.trees.values()):
        for context in (b"cde", b" ab", b"zzc", b"zzz"):
            ngrams = (int.from_bytes(context, "big") << 8) + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_pruning_preserves_code_lengths_of_retained_ngrams(labelled, model):
    pruned_model = train_language_model(labelled, NGRAM_ORDER, max_nodes=1500)
    for lang, full_tree in model.trees.items():
        tree = pruned_model.trees[lang]
        ngrams = tree.keys[tree.keys >= 256 ** (NGRAM_ORDER + 1)] % 256 ** (
            NGRAM_ORDER + 1
        )
        assert len(ngrams) and len(tree.keys) < len(full_tree.keys)
        assert np.allclose(tree.code_lengths(ngrams), full_tree.code_lengths(ngrams))


def test_handles_edge_case_rows_and_scores_the_full_text(spark, model):
    mostly_bb = (
        random_text(50, 2000, ALPHABETS["aa"])
        + " "
        + random_text(51, 60_000, ALPHABETS["bb"])
    )
    texts = [
        None,
        "",
        "12 !",
        random_text(52, 9, ALPHABETS["aa"]).upper(),
        mostly_bb,
        "東京の天気",
    ]
    docs_df = documents(spark, [*enumerate(texts), (3, texts[3])])
    actual = rows_of(
        identify_languages(docs_df, model).select("doc_id", "lang_pred", "score", "id")
    )
    assert actual[:3] == [(doc_id, "und", 0, "mine") for doc_id in range(3)]
    assert [row[:3] for row in actual[3:6]] == [
        (3, "aa", 1),
        (3, "aa", 1),
        (4, "bb", 1),
    ]
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert rows_of(filtered_df.select("doc_id")) == [(3,), (3,), (4,)]
    assert identify_languages(documents(spark, []), model).count() == 0


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_df = make_df(spark, "lang string, text string", [("y", "same"), ("x", "same")])
    docs_df = documents(spark, [(0, "some"), (1, "7")])
    for training_df, expected in (
        (tied_df, ("x", 0.5)),
        (tied_df.limit(0), ("und", 0)),
    ):
        trained_model = train_language_model(training_df)
        result_df = identify_languages(docs_df, trained_model).select(
            "doc_id", "lang_pred", "score"
        )
        assert rows_of(result_df) == [(0, *expected), (1, "und", 0)]
        assert rows_of(filter_by_language(docs_df, trained_model).select("doc_id")) == [
            (0,)
        ]


def test_filters_by_language_and_score_and_evaluates_udf_once(spark):
    training_df = make_df(
        spark, "lang string, text string", [("x", "both left"), ("y", "both rear")]
    )
    trained_model = train_language_model(training_df)
    docs_df = documents(spark, [(0, "both"), (1, "left"), (2, "rear")])
    assert rows_of(
        filter_by_language(docs_df, trained_model, min_score=0.65).select("doc_id")
    ) == [(1,), (2,)]
    assert filter_by_language(docs_df, trained_model, []).count() == 0
    filtered_df = filter_by_language(docs_df, trained_model, ["y"], min_score=0.65)
    assert rows_of(filtered_df.select("doc_id")) == [(2,)]
    assert get_physical_plan(filtered_df).count("guess(") == 1
