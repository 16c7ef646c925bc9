"""Shards of bounded size by extendible hashing (Fagin et al., 1979), in built-in functions only.

A row's address is the hash of its key. A bucket holds the addresses that begin with its prefix,
and only a bucket that is too large splits on its next bit. When the corpus grows, a row therefore
stays in its shard or moves to one that was split off from it, and other shards are left alone.

A bucket's number is its prefix with a 1 in front: the root is 1, and `n` splits into `2n` and
`2n + 1`. An address is the number of the deepest possible bucket.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from stratafold.llm.frames import Counted
from stratafold.scratch import StagedResult, stage, stage_with_totals

_ROOT_BUCKET = 1
_ADDRESS_BITS = 62
# Buckets that survive the first pass hold a few very large rows, which take more bits to separate.
_FIRST_SPARE_BITS, _LATER_SPARE_BITS = 1, 4


def assign_shards(
    rows: DataFrame, keys: Sequence[str], size: Column, max_bytes: int
) -> DataFrame:
    """Give every row the `shard_id` of a shard whose `size` totals at most `max_bytes`.

    Only addresses and sizes are shuffled. The rows meet the directory by broadcast unless it has
    over a million slots.

    A row that alone exceeds the limit gets a shard to itself. Rows with equal keys, null ones
    included, share a shard, unless together they exceed the limit: they are then scattered like
    distinct keys. A null size counts as 0. An empty table gives an empty result. All columns pass
    through, except an earlier `shard_id`.
    """
    if max_bytes < 1:
        raise ValueError("a shard must be allowed at least one byte")
    addressed = rows.select(
        struct("*").alias("row"),
        _hash_address(*keys).alias("address"),
        coalesce(size, lit(0)).cast("bigint").alias("bytes"),
    )
    loads = _aggregate_address_sizes(addressed, max_bytes)
    if loads.totals["overflowing"]:
        addressed = _salt_oversized_keys(
            addressed, loads.rows.where(_is_oversized_sql(max_bytes))
        )
        loads = _aggregate_address_sizes(addressed, max_bytes)

    located = addressed.withColumn("shard_id", lit(_ROOT_BUCKET).cast("bigint"))
    for depth, page in _build_directory_pages(loads, max_bytes):
        located = (
            located.withColumn("slot", _bucket_at_depth(depth))
            .join(page.for_join("slot", "bucket"), "slot", "left")
            .select("row", "address", coalesce("bucket", "shard_id").alias("shard_id"))
        )
    sharded = col("row").withField("shard_id", col("shard_id"))
    return located.select(sharded.alias("row")).select("row.*")


def shard_prefix(shard_id: Column) -> Column:
    """The hash bits that a shard's rows begin with, as text. Their number is its local depth."""
    return substring(F.bin(shard_id), 2, _ADDRESS_BITS)


def write_shards(sharded: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Write one Parquet file per shard, in key order, into a new folder, and read them back."""
    arranged = sharded.repartition("shard_id").sortWithinPartitions("shard_id", *keys)
    arranged.write.partitionBy("shard_id").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def _hash_address(*columns: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - _ADDRESS_BITS) + (
        1 << _ADDRESS_BITS
    )


def _bucket_at_depth(depth: int) -> Column:
    return shiftright("address", _ADDRESS_BITS - depth)


def _is_oversized_sql(max_bytes: int) -> str:
    return f"bytes > {max_bytes} AND rows > 1"


def _size_aggregates() -> list[Column]:
    return [F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")]


def _aggregate_address_sizes(addressed: DataFrame, max_bytes: int) -> StagedResult:
    return stage_with_totals(
        addressed.withColumn("rows", lit(1))
        .groupBy("address")
        .agg(*_size_aggregates()),
        overflowing=f"count_if({_is_oversized_sql(max_bytes)})",
        bytes="coalesce(sum(bytes), 0)",
        rows="coalesce(sum(rows), 0)",
    )


def _salt_oversized_keys(addressed: DataFrame, overflowing: DataFrame) -> DataFrame:
    """Give each row of an overflowing key its own address. Staging keeps it across retries."""
    flagged = Counted.stage(overflowing.select("address", lit(True).alias("overflows")))
    own = when(
        col("overflows"), _hash_address("address", monotonically_increasing_id())
    )
    return stage(
        addressed.join(
            flagged.for_join("address", "overflows"), "address", "left"
        ).select("row", coalesce(own, "address").alias("address"), "bytes")
    )


def _build_directory_pages(
    loads: StagedResult, max_bytes: int
) -> Iterator[tuple[int, Counted]]:
    """The directory's pages, each with the number of address bits that index its slots.

    A later page covers only the slots that the one before left too large, so a few deep buckets
    do not double the whole directory.
    """
    pending, depth, left = loads.rows, 0, loads.totals
    buckets = int(left["bytes"] > max_bytes and left["rows"] > 1)
    while buckets and depth < _ADDRESS_BITS:
        parts = min(left["bytes"] / max_bytes, left["rows"]) / buckets
        spare = _LATER_SPARE_BITS if depth else _FIRST_SPARE_BITS
        deeper = min(depth + math.ceil(math.log2(parts)) + spare, _ADDRESS_BITS)
        leaves = stage_with_totals(
            _split_buckets(pending, depth, deeper, max_bytes),
            buckets="count_if(too_large)",
            bytes="sum(if(too_large, bytes, 0))",
            rows="sum(if(too_large, rows, 0))",
        )
        slots = "explode(sequence(shiftleft(bucket, unused), shiftleft(bucket + 1, unused) - 1))"
        yield deeper, Counted.stage(
            leaves.rows.selectExpr(f"{slots} AS slot", "bucket")
        )
        unsettled = leaves.rows.where("too_large").select("bucket")
        pending = loads.rows.join(
            unsettled, _bucket_at_depth(deeper) == col("bucket"), "left_semi"
        )
        depth = deeper
        left = leaves.totals
        buckets = leaves.totals["buckets"]


def _split_buckets(
    pending: DataFrame, depth: int, deeper: int, max_bytes: int
) -> DataFrame:
    """Make all splits between two depths in one job, and return the buckets that they end in.

    `unused` is the number of bits by which a bucket's prefix falls short of `deeper`.
    """
    siblings = Window.partitionBy(shiftright("bucket", 1))
    parent_splits = (F.sum("bytes").over(siblings) > max_bytes) & (
        F.sum("rows").over(siblings) > 1
    )
    return (
        pending.groupBy(_bucket_at_depth(deeper).alias("slot"))
        .agg(*_size_aggregates())
        .withColumn("unused", explode(sequence(lit(0), lit(deeper - depth - 1))))
        .groupBy(expr("shiftright(slot, unused) AS bucket"), "unused")
        .agg(*_size_aggregates())
        .withColumns(
            {"exists": parent_splits, "too_large": expr(_is_oversized_sql(max_bytes))}
        )
        .where(col("exists") & (~col("too_large") | (col("unused") == 0)))
    )
