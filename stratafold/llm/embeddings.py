"""Detect near-duplicate embeddings with cross-polytope LSH followed by exact cosine similarity.

Pairs are never materialized as rows, and identical vectors are hashed once. Each bucket is split
into tiles of bounded size. A tile emits only each vector's link count and one edge to the minimum
id of its local component. A pair may collide in many buckets but is counted only in the first.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    struct,
    xxhash64,
)

from stratafold.llm.components import find_connected_components, find_local_components
from stratafold.llm.cross_polytope import CrossPolytopeLSH
from stratafold.llm.frames import deduplicate_by_id
from stratafold.llm.ragged import Ragged
from stratafold.scratch import stage

_BUCKET_KEY = ("block", "dimensions", "table", "code")
_HASH_BATCH_ELEMENTS = 1 << 16


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    block_column: str | None = None,
    index: CrossPolytopeLSH = CrossPolytopeLSH(),
    tile_size: int = 512,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return one row per vector with its integer id, `n_links`, `component_id` and `kept`.

    Two vectors are linked if they collide in an LSH bucket and their cosine similarity, in double
    precision, is at least `threshold`. In 64 dimensions the default index has over 99% recall at
    0.93, and more above it. With a `block_column`, only vectors in the same block are compared.
    `component_id` is the minimum id in the connected component; the vector with that id is `kept`.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has
    a null block. Vectors of different lengths are never linked, and identical ones always are. For
    duplicate ids the greatest row is used, and rows with a null id are dropped. An empty input
    gives an empty result. Other columns are ignored, regardless of their names.
    """
    block = col(block_column) if block_column else lit(0)
    columns = col(id_column).cast("bigint"), col(vector_column), block
    rows = deduplicate_by_id(
        vectors.select(*columns).toDF("id", "vector", "block"), "id"
    )
    valid_rows = rows.where(
        col("block").isNotNull() & _is_finite_nonzero(col("vector"))
    )
    distinct_vectors = stage(
        valid_rows.groupBy("block", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("codes", _compute_lsh_codes(col("vector"), index))
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _compare_tiles(batch, threshold, index.tables)

    tiles = _build_tiles(distinct_vectors, index.probes, tile_size)
    matches = stage(
        tiles.mapInArrow(compare_batches, "id bigint, links bigint, least bigint")
    )
    edges = (
        matches.where("id != least").selectExpr("id AS src", "least AS dst").distinct()
    )
    components = stage(
        distinct_vectors.join(
            matches.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .where("copies > 1 OR links > 0")
        .join(find_connected_components(edges), "id", "left")
        .select(
            _vector_digest(),
            expr("copies - 1 + coalesce(links, 0) AS n_links"),
            coalesce("component_id", "id").alias("component_id"),
        )
    )
    linked_rows = valid_rows.select("id", _vector_digest()).join(components, "digest")
    component_id = coalesce("component_id", "id")
    return rows.join(linked_rows, "id", "left").select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (col("id") == component_id).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, and a null element makes the whole predicate null.
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _vector_digest() -> Column:
    hashes = [xxhash64(lit(seed), "block", "vector") for seed in (0, 1)]
    return array(*hashes).alias("digest")


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Return equal-length vectors as a matrix of unit rows, prescaled to avoid overflow and underflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_lsh_codes(vector: Column, index: CrossPolytopeLSH) -> Column:
    @arrow_udf("array<int>")
    def hash_vectors(column: pa.Array) -> pa.Array:
        lengths = column.value_lengths().to_numpy()
        result = np.zeros((len(column), index.tables * index.probes), np.int32)
        for length in np.unique(lengths).tolist():
            row_indices = np.flatnonzero(lengths == length)
            batch_size = max(1, _HASH_BATCH_ELEMENTS // length)
            for batch in np.split(
                row_indices, range(batch_size, len(row_indices), batch_size)
            ):
                result[batch] = index.codes(_l2_normalize(column.take(batch))).reshape(
                    len(batch), -1
                )
        return Ragged(
            result.ravel(), np.arange(len(column) + 1) * result.shape[1]
        ).to_lists()

    return hash_vectors(vector)


def _build_tiles(distinct_vectors: DataFrame, probes: int, tile_size: int) -> DataFrame:
    """Return each tile's `table` and `members`, joining vectors only for buckets with collisions.

    Each bucket is a grid of tiles. Vectors indexed in it (`resident`) are hash-partitioned into
    rows, and all vectors that probe it (`visitor`), including the indexed ones, into columns.
    """
    bucket_probes = distinct_vectors.selectExpr(
        "id", "block", "size(vector) AS dimensions", "posexplode(codes) AS (slot, code)"
    ).selectExpr("*", f"slot DIV {probes} AS table", f"slot % {probes} = 0 AS home")
    grid_shapes = stage(
        bucket_probes.groupBy(*_BUCKET_KEY)
        .agg(count_if("home").alias("residents"), F.count("*").alias("visitors"))
        .where("residents > 0 AND visitors > 1")
        .select(
            *_BUCKET_KEY,
            ceil(col("residents") / tile_size).alias("height"),
            ceil(col("visitors") / tile_size).alias("width"),
        )
    )
    column_tiles = "transform(sequence(0, height - 1), other -> other * width + column)"
    row_tiles = "if(home, sequence(row * width, row * width + width - 1), array())"
    tile_assignments = (
        bucket_probes.join(grid_shapes, list(_BUCKET_KEY))
        .withColumn("row", pmod(xxhash64("id"), "height"))
        .withColumn("column", pmod(xxhash64("id"), "width"))
        .withColumn("tile", explode(expr(f"array_union({column_tiles}, {row_tiles})")))
        .select(
            "id",
            *_BUCKET_KEY,
            "tile",
            expr("home AND tile DIV width = row AS resident"),
            expr("tile % width = column AS visitor"),
        )
    )
    member = struct("id", "copies", "resident", "visitor", "vector", "codes")
    return (
        tile_assignments.join(distinct_vectors.drop("block"), "id")
        .groupBy(*_BUCKET_KEY, "tile")
        .agg(collect_list(member).alias("members"))
        .select("table", "members")
    )


def _compare_tiles(
    tiles: pa.RecordBatch, threshold: float, num_tables: int
) -> pa.RecordBatch:
    """Return each linked vector's `links` count and its component's `least` id within each tile."""
    members = tiles["members"].flatten()
    counts = tiles["members"].value_lengths().to_pylist()
    ids, copies, is_indexed, is_query = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("id", "copies", "resident", "visitor")
    )
    codes = (
        members.field("codes").flatten().to_numpy().reshape(len(ids), num_tables, -1)
    )
    vectors, offset = members.field("vector"), 0
    results = [np.zeros((3, 0), np.int64)]
    for table, count in zip(tiles["table"].to_pylist(), counts, strict=True):
        unit_vectors = _l2_normalize(vectors.slice(offset, count))
        indexed = np.flatnonzero(is_indexed[offset : offset + count])
        queries = np.flatnonzero(is_query[offset : offset + count])
        rows, columns = np.nonzero(
            unit_vectors[indexed] @ unit_vectors[queries].T >= threshold
        )
        pairs = offset + np.stack([indexed[rows], queries[columns]])
        pairs = _deduplicate_candidate_pairs(
            pairs[:, pairs[0] != pairs[1]], ids, codes, table
        )
        if pairs.size:
            linked_ids, min_ids = find_local_components(*ids[pairs])
            endpoints = np.searchsorted(linked_ids, ids[pairs].ravel())
            link_counts = np.bincount(endpoints, copies[pairs[::-1]].ravel())
            results.append(
                np.stack([linked_ids, link_counts.astype(np.int64), min_ids])
            )
        offset += count
    return pa.record_batch(
        list(np.concatenate(results, axis=1)), ["id", "links", "least"]
    )


def _deduplicate_candidate_pairs(
    pairs: np.ndarray, ids: np.ndarray, codes: np.ndarray, current_table: int
) -> np.ndarray:
    """Return the (indexed, query) pairs that did not collide in an earlier table.

    If two vectors probe each other's home buckets, keep the pair whose indexed vector has the lower id.
    """

    def collides(pairs: np.ndarray, table: int) -> np.ndarray:
        indexed, queries = pairs
        return (codes[queries, table] == codes[indexed, table, :1]).any(axis=1)

    for earlier_table in range(current_table):
        if not pairs.size:
            return pairs
        pairs = pairs[
            :, ~(collides(pairs, earlier_table) | collides(pairs[::-1], earlier_table))
        ]
    return pairs[
        :, (ids[pairs[0]] < ids[pairs[1]]) | ~collides(pairs[::-1], current_table)
    ]
