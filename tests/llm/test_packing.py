"""Test that bin packing is optimal on small inputs and packed sequences preserve every token."""

from collections import defaultdict
from itertools import chain
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stratafold.llm.bin_completion import best_fit_decreasing, pack_with_bin_completion
from stratafold.llm.packing import tokenize_into_chunks, pack, assemble_sequences
from stratafold.llm.tokens import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_tokens import BYTE_BPE, library
from tests.support import make_df, sort_rows, rows_of


def brute_force_min_bins(sizes, capacity, loads=()):
    """Return the minimum number of bins by trying every bin for every item."""
    if not sizes:
        return len(loads)
    size, *rest = sizes
    options = {tuple(sorted((*loads, size)))} | {
        tuple(sorted((*loads[:i], load + size, *loads[i + 1 :])))
        for i, load in enumerate(loads)
        if load + size <= capacity
    }
    return min(brute_force_min_bins(rest, capacity, option) for option in options)


def assert_valid_packing(bins, sizes, capacity):
    assert sorted(chain(*bins)) == sorted(sizes)
    assert all(0 < sum(bin_items) <= capacity for bin_items in bins)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 20) | st.integers(4, 9), max_size=9))
def test_bin_completion_is_optimal_on_small_cases(sizes):
    bins = pack_with_bin_completion(sizes, 20, max_steps=10**6)
    assert_valid_packing(bins, sizes, 20)
    assert len(bins) == brute_force_min_bins(sorted(sizes, reverse=True), 20)


def test_bin_completion_beats_best_fit_and_falls_back_to_it_at_step_limit():
    rng = Random(1)
    pairs = [(rng.randint(380, 490), rng.randint(250, 260)) for _ in range(40)]
    sizes = [size for a, b in pairs for size in (a, b, 1000 - a - b)]
    optimised_bins, fallback_bins = (
        pack_with_bin_completion(sizes, 1000, steps) for steps in (2000, 0)
    )
    assert_valid_packing(optimised_bins, sizes, 1000)
    assert fallback_bins == best_fit_decreasing(sizes, 1000)
    assert len(optimised_bins) <= 42 < len(fallback_bins)


def test_sequences_preserve_all_tokens_and_only_long_documents_are_split(spark):
    capacity, eos_id = 32, 2
    texts = [*EDGE_CASE_TEXTS, " a" * 31, " a" * 32, " a" * 63, random_text(0, 5000)]
    rows = [
        *enumerate(texts + [random_text(n, n % 9) for n in range(200)]),
        (3, "x"),
        (None, "no id"),
    ]
    chunks_df = tokenize_into_chunks(
        documents(spark, rows), Vocabulary.load(BYTE_BPE), capacity, eos_id
    )
    packed_df = pack(with_conflicting_columns(chunks_df), capacity, group_size=80)
    sequences = {
        key: np.frombuffer(ids, "<u4")
        for key, ids, _ in rows_of(assemble_sequences(packed_df))
    }

    actual, sequence_lengths = [], defaultdict(int)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] and row.number == "mine"
        sequence_lengths[row.sequence_id] += row.length
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        actual.append((row.doc_id, row.piece, row.start, ids.tolist()))

    expected = []
    for doc_id, text in rows:
        ids = [*library(BYTE_BPE)(text or ""), eos_id]
        for chunk_index, stop in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            expected.append((doc_id, chunk_index, start, ids[start:stop]))
    assert sort_rows(actual) == sort_rows(expected)
    assert max(sequence_lengths.values()) <= capacity
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / capacity + 3


def test_pack_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    chunks_df = tokenize_into_chunks(
        documents(spark, []), Vocabulary.load(BYTE_BPE), 8, 2
    )
    assert pack(chunks_df, 8).count() == 0
    with pytest.raises(ValueError, match="3 pieces"):
        pack(make_df(spark, "length bigint", [(9,), (0,), (None,), (8,)]), 8)
