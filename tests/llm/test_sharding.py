"""Tests for shard assignment against a reference that splits hash buckets recursively."""

from collections import Counter
from random import Random

from pyspark.sql.functions import col, octet_length

from stratafold.llm.sharding import assign_shards, shard_prefix, write_shards
from tests.llm.support import documents
from tests.support import sort_rows, rows_of

MAX_SHARD_BYTES = 2000


def reference_shard_prefixes(rows, prefix=""):
    """Map the ID of each (id, hash bits, size) row to its shard prefix."""
    if len(rows) <= 1 or sum(size or 0 for *_, size in rows) <= MAX_SHARD_BYTES:
        return {doc_id: prefix for doc_id, *_ in rows}
    left_rows, right_rows = (
        [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"
    )
    return reference_shard_prefixes(left_rows, prefix + "0") | reference_shard_prefixes(
        right_rows, prefix + "1"
    )


def shard_documents(docs_df):
    return assign_shards(docs_df, ["doc_id"], octet_length("text"), MAX_SHARD_BYTES)


def test_splits_only_oversized_buckets(spark, built_ins_only):
    rng = Random(0)
    texts = [None, "", "é" * 50_000, "x" * MAX_SHARD_BYTES]
    texts += ["y" * rng.randrange(90) for _ in range(400)]
    docs_df = documents(spark, list(enumerate(texts)))
    hashed_df = docs_df.selectExpr(
        "doc_id", "lpad(bin(xxhash64(doc_id)), 64, '0')", "octet_length(text)"
    )
    expected = reference_shard_prefixes(rows_of(hashed_df))
    sharded_df = built_ins_only(shard_documents(docs_df)).select(
        "doc_id", shard_prefix(col("shard_id"))
    )
    assert dict(rows_of(sharded_df)) == expected
    assert len(set(map(len, expected.values()))) > 4


def test_spreads_hot_key_across_shards_and_writes_every_row(spark, tmp_path):
    rows = [(7, "copy " * 10)] * 200 + [(None, "no key")] * 3
    rows += [(n, "z" * 40) for n in range(9, 99)]
    docs_df = documents(spark, rows)
    written_df = write_shards(
        shard_documents(docs_df), ["doc_id"], str(tmp_path / "shards")
    )
    actual = rows_of(written_df.select("doc_id", "text", "row", "shard_id"))
    assert sort_rows(row[:3] for row in actual) == sort_rows(
        (*row, "mine") for row in rows
    )
    shard_sizes = Counter()
    for _, text, _, shard_id in actual:
        shard_sizes[shard_id] += len(text)
    assert max(shard_sizes.values()) <= MAX_SHARD_BYTES
    assert len({shard_id for doc_id, *_, shard_id in actual if doc_id is None}) == 1
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(shard_sizes)


def test_does_not_split_small_or_empty_table(spark):
    assert (
        rows_of(
            shard_documents(documents(spark, [(1, "a"), (2, "b")])).select("shard_id")
        )
        == [(1,)] * 2
    )
    assert shard_documents(documents(spark, [])).count() == 0
