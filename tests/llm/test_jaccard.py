"""Test that the grouped prefix join finds the same clusters as an all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stratafold.llm import frames, jaccard
from stratafold.llm.hashing import shingle_hashes, word_hashes
from stratafold.llm.jaccard import near_duplicate_classes
from stratafold.llm.ragged import Ragged
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_components,
    random_text,
)
from tests.support import sort_rows, rows_of


def reference_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def reference_classes(texts, width, percent):
    shingle_sets = [reference_shingles(text, width) for text in texts]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(set_a & set_b))
        and 100 * overlap >= percent * len(set_a | set_b)
    ]
    component_ids = reference_components(range(len(texts)), edges)
    return sort_rows(
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = rng.sample(["p", "q", f"r{pos}"], 1)
    return " ".join(words)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbé \t\n\0\x1c\xa0", max_size=40)), st.integers(1, 4)
)
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, width):
    words = word_hashes(Ragged.of_texts(pa.array(texts, pa.string())))
    hashed = [row.tolist() for row in shingle_hashes(words, width).distinct().rows()]
    expected = [reference_shingles(text, width) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    assert [len({*a} & {*b}) for a, b in combinations(hashed, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


@pytest.mark.parametrize(
    ("width", "percent", "broadcast_rows"), [(4, 85, 10**6), (2, 60, 0)]
)
def test_clusters_match_brute_force(spark, monkeypatch, width, percent, broadcast_rows):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = Random(width)
    shared_prefix = random_text("shared", 60)
    long_text = random_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Ä b",
        "ä B",
        "ä b",
        long_text,
        long_text + " more",
        long_text[:9000],
    ]
    texts += [random_text("tie", count) for count in (23, 20)] + [
        random_text("miss", n) for n in (22, 19)
    ]
    texts += [f"{shared_prefix} {random_text(seed, 2 * seed)}" for seed in range(25)]
    for group in range(12):
        variants = [random_text(group + 100, 12 + 9 * group)]
        for _ in range(15):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randrange(4))
            )
        texts += variants
    rng.shuffle(texts)
    rows = [*enumerate(texts), (5, texts[5]), (6, None), (None, shared_prefix)]
    result_df = near_duplicate_classes(documents(spark, rows), width, percent / 100)
    assert rows_of(result_df) == reference_classes(texts, width, percent)


def test_large_cluster_needs_a_linear_number_of_verifications(spark, monkeypatch):
    candidate_counts = []

    def spy_verify(
        join, candidates_df, original_verify=jaccard._GroupedPrefixJoin._verified
    ):
        candidate_counts.append(candidates_df.count())
        return original_verify(join, candidates_df)

    monkeypatch.setattr(jaccard._GroupedPrefixJoin, "_verified", spy_verify)
    words = random_text(0, 120).split()
    texts = [
        " ".join([*words[: n % 120], f"own{n}", *words[n % 120 :]]) for n in range(1500)
    ]
    result_df = near_duplicate_classes(
        documents(spark, list(enumerate(texts + texts[:1] * 1000)))
    )
    assert rows_of(result_df.groupBy("component_id").count()) == [(0, 2500)]
    assert sum(candidate_counts) <= 2 * len(texts)


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0
