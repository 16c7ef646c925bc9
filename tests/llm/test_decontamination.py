"""Test that sketch-based contamination detection finds every match that brute force finds."""

import re
from random import Random

import pytest

from stratafold.llm import frames
from stratafold.llm.decontamination import find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, rows_of

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_leaks(docs, items):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def get_shingles(text, width):
        return set(zip(*(tokenize(text)[offset:] for offset in range(width))))

    for doc_id, text in set(docs):
        doc_shingles = {width: get_shingles(text, width) for width in (3, 4, 5)}
        for item_id, item in set(items):
            if doc_id is not None and (width := min(len(tokenize(item)), 5)) >= 3:
                size = len(get_shingles(item, width))
                overlap = len(get_shingles(item, width) & doc_shingles[width])
                if 5 * overlap >= 4 * size:
                    yield doc_id, item_id, size, overlap, overlap / size


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_contamination_matches_brute_force(
    spark, built_ins_only, no_broadcast, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = Random(0)
    template = random_text("template", 12)
    item_texts = [
        random_text(size, size) for size in (2, 3, 4, 5, 6, 9, 14, 20, 21, 36, 37, 150)
    ]
    item_texts += [f"{template} {random_text(-n, n)}" for n in range(1, 12)]
    items = [
        *enumerate([*item_texts, None, ""]),
        (7, item_texts[7]),
        (None, item_texts[8]),
    ]

    texts = [
        *EDGE_CASE_TEXTS,
        template,
        f"{random_text('long', 30_000)} {item_texts[6]}",
        *item_texts,
    ]
    for seed in range(150):
        words = rng.choice(item_texts).split()
        prefix = words[: round(len(words) * rng.uniform(0.7, 1))]
        texts.append(
            f"{random_text(seed + 500, 40)} {', '.join(prefix).upper()}! {random_text(seed, 1)}"
        )
    rows = [*enumerate(texts), (15, texts[15]), (None, item_texts[9])]

    result_df = find_contamination(
        documents(spark, rows),
        with_conflicting_columns(make_df(spark, ITEMS_SCHEMA, items)),
    )
    expected = sort_rows(reference_leaks(rows, items))
    assert rows_of(built_ins_only(result_df)) == expected
    assert min(row[-1] for row in expected) == 0.8


def test_no_contamination_when_either_input_is_empty(spark):
    rows = [(1, random_text(0, 9))]
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, ITEMS_SCHEMA, rows)
        ).count()
        == 0
    )
    assert (
        find_contamination(
            documents(spark, rows), make_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 0
    )
