"""Co-occurrence pair generation, with separate handling for groups too large to pair in full."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from stratafold.operators.joins import lookup_join
from stratafold.scratch import stage, stage_with_totals
from stratafold.session import get_shuffle_partitions

BLOCK_SIZE = 256
DENSE_GROUP_THRESHOLD = 512
PAIRS_PER_TASK = 5_000_000

# Flag column set by `split_dense_groups` on members that are counted instead of paired.
IN_DENSE_GROUP_COLUMN = "_in_crowd"


def find_large_groups(
    members: DataFrame, group_keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return the groups with more than `threshold` rows, staged with `_size`, or None if none exist."""
    sizes = members.groupBy(*group_keys).agg(count("*").alias("_size"))
    large_groups = stage_with_totals(
        sizes.where(col("_size") > threshold), groups="count(*)"
    )
    return large_groups.rows if large_groups.totals["groups"] else None


def generate_member_pairs(
    members: DataFrame,
    group_keys: Sequence[str],
    member_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each member pair in a group once, as structs `a` and `b` with the greater member in `a`.

    `members` has one row per group and member. It is read twice, so it should be materialized. The
    structs hold all of its columns except `group_keys`. A group larger than `block_size` is hashed
    into blocks of about that size, and each pair of blocks forms a tile that is shuffled
    independently. No task holds more than two blocks of a group at a time, and a very large group
    is distributed across the whole cluster.

    Pairs in which `split_dense_groups` flagged both members are skipped and add no work.
    """
    if IN_DENSE_GROUP_COLUMN not in members.columns:
        members = members.withColumn(IN_DENSE_GROUP_COLUMN, lit(False))
    payload_cols = [name for name in members.columns if name not in group_keys]
    sizes, totals, _ = stage_with_totals(
        members.groupBy(*group_keys).agg(
            count_if(~col(IN_DENSE_GROUP_COLUMN)).alias("_paired"),
            count_if(IN_DENSE_GROUP_COLUMN).alias("_counted"),
        ),
        largest="coalesce(max(_paired + _counted), 0)",
        pairs="coalesce(sum(_paired * (_paired / 2 + _counted)), 0)",
    )
    if totals["largest"] > block_size:
        large_groups = sizes.where(col("_paired") + col("_counted") > block_size)
        with_blocks = _replicate_to_blocks(
            lookup_join(members, large_groups, group_keys), member_col, block_size
        )
    else:
        with_blocks = members.withColumns({"_block": lit(0), "_other": lit(0)})
    tile_keys = [*group_keys, "_low", "_high"]
    tiles = (
        with_blocks.selectExpr(
            "*", "least(_block, _other) AS _low", "greatest(_block, _other) AS _high"
        )
        .groupBy(*tile_keys)
        .agg(
            collect_list(struct(*payload_cols, "_block")).alias("_members"),
            F.min(xxhash64(member_col, "_low", "_high")).alias("_minhash"),
        )
    )
    # Groups with many members in common tend to share a MinHash, so range partitioning on it
    # co-locates their duplicate pairs in one task. The partition count is based on the number of
    # output pairs, because AQE would size partitions by their input, which is far smaller.
    num_partitions = max(
        get_shuffle_partitions(members.sparkSession),
        int(totals["pairs"] / PAIRS_PER_TASK),
    )
    return (
        tiles.repartitionByRange(num_partitions, "_minhash", *tile_keys)
        .selectExpr("*", "explode(_members) AS a")
        .selectExpr("*", "explode(_members) AS b")
        .where(
            f"a.`{member_col}` > b.`{member_col}` AND (_low = _high OR a._block != b._block)"
        )
        .where(f"NOT (a.{IN_DENSE_GROUP_COLUMN} AND b.{IN_DENSE_GROUP_COLUMN})")
        .select(*group_keys, "a", "b")
    )


def split_dense_groups(
    members: DataFrame,
    group_keys: Sequence[str],
    member_col: str,
    threshold: int = DENSE_GROUP_THRESHOLD,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the staged `members` for `generate_member_pairs`, and the dense group rows or None.

    In each group larger than `threshold`, the members that belong to no larger group form a dense
    group. Dense groups are therefore disjoint, which lets a job use counts instead of enumerating
    their pairs. The group's remaining members are still paired with every member of the group.
    """
    members = stage(members)
    group_keys = list(group_keys)
    if (large_groups := find_large_groups(members, group_keys, threshold)) is None:
        return members, None
    with_sizes = lookup_join(members, large_groups, group_keys)
    group_rank = struct("_size", *group_keys)
    largest_per_member = (
        with_sizes.where("_size IS NOT NULL")
        .groupBy(member_col)
        .agg(F.max(group_rank).alias("_home"))
    )
    flagged = stage(
        lookup_join(with_sizes, largest_per_member, [member_col]).select(
            *members.columns,
            group_rank.eqNullSafe(col("_home")).alias(IN_DENSE_GROUP_COLUMN),
        )
    )
    return flagged, flagged.where(IN_DENSE_GROUP_COLUMN).drop(IN_DENSE_GROUP_COLUMN)


def _replicate_to_blocks(
    members: DataFrame, member_col: str, block_size: int
) -> DataFrame:
    """Assign each member a `_block` and replicate it for every `_other` block it is paired with.

    Dense group blocks are numbered after the regular blocks and are paired only with those.
    """
    num_regular_blocks, num_dense_blocks = (
        expr(f"int(ceil({size} / {block_size}))")
        for size in ("coalesce(_paired, 1)", "coalesce(_counted, 0)")
    )
    in_dense_block = col(IN_DENSE_GROUP_COLUMN) & (num_dense_blocks > 0)
    block = when(
        in_dense_block, num_regular_blocks + pmod(F.hash(member_col), num_dense_blocks)
    )
    replicas = array_repeat(
        lit(0),
        when(in_dense_block, num_regular_blocks).otherwise(
            num_regular_blocks + num_dense_blocks
        ),
    )
    return members.select(
        "*",
        block.otherwise(pmod(F.hash(member_col), num_regular_blocks)).alias("_block"),
        posexplode(replicas).alias("_other", "_unused"),
    )
