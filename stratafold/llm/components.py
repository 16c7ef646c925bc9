"""Cluster near duplicates into connected components using local contraction.

Edges are sorted by their lower endpoint, which co-locates most components and splits the edges of
a high-degree vertex into ranges. Each bounded-size chunk is contracted independently, and each of
its local components is labeled with a random member, its root. A vertex that appears in several
chunks produces edges between their roots. This much smaller edge set is contracted in the same way
until no edges remain.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    greatest,
    least,
    sort_array,
    struct,
)

from stratafold.llm.frames import Counted
from stratafold.llm.hashing import mix64
from stratafold.scratch import StagedResult, stage, stage_with_totals
from stratafold.session import get_shuffle_partitions


def find_connected_components(links: DataFrame, run_length: int = 250_000) -> DataFrame:
    """Label each vertex `id` in the edges (`src`, `dst`) with the minimum id in its component.

    A task holds about `run_length` edges in memory at a time. Roots are resampled in each pass, so
    even a long chain needs only O(log n) passes. Edges are undirected and may contain duplicates.
    """
    edges = links.selectExpr("bigint(src) AS src", "bigint(dst) AS dst")
    pending = _normalize_edges(edges.withColumn("least", least("src", "dst")))
    passes = [_contracted(pending.rows, run_length, seed=0)]
    while passes[-1].totals["divided"]:
        root_edge_exprs = "root AS src", "explode(other_roots) AS dst", "least"
        pending = _normalize_edges(passes[-1].rows.selectExpr(*root_edge_exprs))
        coalesced_edges = pending.rows.coalesce(-(-pending.count // run_length))
        passes.append(_contracted(coalesced_edges, run_length, seed=len(passes)))

    labels = passes.pop().rows.select("id", col("least").alias("component_id"))
    for prev_pass in reversed(passes):
        joined = prev_pass.rows.join(labels.toDF("root", "reached"), "root", "left")
        labels = stage(
            joined.select("id", coalesce("reached", "least").alias("component_id"))
        )
    return labels


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vertex ids and the minimum id in each vertex's component."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return ids, ids[parent]


def _normalize_edges(links: DataFrame) -> Counted:
    """Deduplicate and sort edges, keeping the minimum known id (`least`) in each one's component."""
    return Counted.stage(
        links.groupBy(
            least("src", "dst").alias("low"), greatest("src", "dst").alias("high")
        )
        .agg(F.min("least").alias("least"))
        .repartitionByRange(get_shuffle_partitions(links.sparkSession), "low", "high")
        .sortWithinPartitions("low", "high")
    )


def _contracted(links: DataFrame, run_length: int, seed: int) -> StagedResult:
    """Run one contraction pass and stage one row per vertex `id`.

    Each row holds the minimum id across the vertex's local components (`least`), the `root` of the
    component with that minimum, and the roots of the remaining components (`other_roots`).
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch(batches, run_length):
            yield _label_local_components(chunk, seed)

    return stage_with_totals(
        links.mapInArrow(contract_partition, "id bigint, least bigint, root bigint")
        .groupBy("id")
        .agg(sort_array(collect_set(struct("least", "root"))).alias("parts"))
        .selectExpr(
            "id",
            "parts[0].least AS least",
            "parts[0].root AS root",
            "slice(parts.root, 2, size(parts)) AS other_roots",
        ),
        divided="count_if(size(other_roots) > 0)",
    )


def _rebatch(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.Table]:
    """Regroup `batches` into tables of `length` rows. The last table may be shorter."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) > length:
            yield table[:length]
            table = table[length:]
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _label_local_components(links: pa.Table, seed: int) -> pa.RecordBatch:
    """Label each vertex with its local component's minimum known id (`least`) and `root`.

    Root selection is deterministic for a given seed, so a retried task picks the same roots.
    """
    low, high, known_min_ids = (
        links[name].to_numpy() for name in ("low", "high", "least")
    )
    ids, labels = find_local_components(low, high)
    perm = np.argsort(mix64(mix64(ids.view(np.uint64)) + np.uint64(seed)))
    min_ids, root_idx = np.unique(labels[perm], return_index=True)
    comp_idx = np.searchsorted(min_ids, labels)
    np.minimum.at(min_ids, comp_idx[np.searchsorted(ids, low)], known_min_ids)
    return pa.record_batch(
        {"id": ids, "least": min_ids[comp_idx], "root": ids[perm[root_idx]][comp_idx]}
    )
