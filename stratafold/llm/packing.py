"""Pack tokenized documents into training sequences, splitting only those that are too long."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
)

from stratafold.llm.bin_completion import pack_with_bin_completion
from stratafold.llm.ragged import Ragged, positions_within_rows, prefix_sums
from stratafold.llm.tokens import BATCH_BYTES, Vocabulary
from stratafold.scratch import stage_with_totals


def tokenize_into_chunks(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into chunks of at most `capacity` tokens.

    Returns one row per chunk with the document id, `piece` (zero-based chunk index), `start` (token
    offset in the document), `length` and `ids` (little-endian unsigned 32-bit integers). Only a
    document's first chunk can be shorter than `capacity`.

    A null or empty text yields one chunk containing only `end_id`, and a very long text yields many
    chunks. Every row is treated as a document, even if its id is null or duplicated. Empty input
    returns an empty result. Other columns are ignored, regardless of name.
    """
    texts = docs.select(
        col(id_column).alias("id"), make_valid_utf8(text_column).alias("text")
    )
    get_encoder = vocabulary.for_workers(docs.sparkSession)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["id"]
            for text_batch in Ragged.of_texts(batch["text"]).batches(BATCH_BYTES):
                yield _build_chunk_batch(
                    doc_ids, get_encoder().ids(text_batch), capacity, end_id
                )
                doc_ids = doc_ids[len(text_batch) :]

    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(tokenize_batches, schema).withColumnRenamed("id", id_column)


def pack(
    chunks: DataFrame, capacity: int, group_size: int = 100_000, max_steps: int = 2_000
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`, using as few sequences as possible.

    Each `length` must be between 1 and `capacity`; null or out-of-range values raise ValueError. A
    full chunk forms its own sequence and is never shuffled. Partial chunks are sorted by length and
    assigned round-robin to groups of about `group_size`, so all groups have a similar length
    distribution. Each group is packed with bin completion, which stops searching for a better
    packing after `max_steps` dead ends. Only lengths, not tokens, are sent to the Python workers.

    Chunks of equal length are interchangeable, and duplicate rows are each packed. Empty input
    returns an empty result. Other columns pass through, but existing `sequence_id` and `offset`
    columns are replaced.
    """
    indexed_chunks = stage_with_totals(
        chunks.select(
            struct("*").alias("row"),
            "length",
            monotonically_increasing_id().alias("number"),
        ),
        partial=f"count_if(length < {capacity})",
        unfit=f"count_if(length IS NULL OR length NOT BETWEEN 1 AND {capacity})",
    )
    if invalid_count := indexed_chunks.totals["unfit"]:
        raise ValueError(
            f"{invalid_count} pieces do not have a length of 1 to {capacity}"
        )

    def assign_sequences(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity, max_steps)

    num_groups = max(1, -(-indexed_chunks.totals["partial"] // group_size))
    partial_chunks = indexed_chunks.rows.where(col("length") < capacity)
    round_robin_index = monotonically_increasing_id() + F.hash(spark_partition_id())
    assignments = (
        partial_chunks.select("number", "length")
        .sortWithinPartitions("length", "number")
        .withColumn("group", pmod(round_robin_index, num_groups))
        .repartition(num_groups, "group")
        .groupBy("group")
        .applyInArrow(
            assign_sequences, "number bigint, sequence_id bigint, offset bigint"
        )
    )
    full_chunks = indexed_chunks.rows.where(col("length") == capacity).withColumns(
        {"sequence_id": col("number"), "offset": lit(0).cast("bigint")}
    )
    output_row = col("row")
    for name in ("sequence_id", "offset"):
        output_row = output_row.withField(name, col(name))
    packed_chunks = full_chunks.unionByName(partial_chunks.join(assignments, "number"))
    return packed_chunks.select(output_row.alias("row")).select("row.*")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed chunks into one row per `sequence_id`, with their offsets."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def _build_chunk_batch(
    doc_ids: pa.Array, tokens: Ragged, capacity: int, end_id: int
) -> pa.RecordBatch:
    terminated_tokens = np.insert(tokens.values, tokens.offsets[1:], end_id)
    doc_lengths = tokens.lengths + 1
    chunk_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_idx = positions_within_rows(chunk_counts)
    end = doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
    start = np.maximum(end - capacity, 0)
    columns = {
        "id": doc_ids.take(doc_idx),
        "piece": chunk_idx.astype(np.int32),
        "start": start,
        "length": end - start,
        "ids": Ragged(terminated_tokens, prefix_sums(end - start))
        .to_binary()
        .cast(pa.binary()),
    }
    return pa.record_batch(columns)


def _pack_group(group: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Pack one group of chunks. Sorting first keeps the result deterministic on task retries."""
    group = group.sort_by([("length", "ascending"), ("number", "ascending")])
    bins = pack_with_bin_completion(group["length"].to_pylist(), capacity, max_steps)
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    row_ids = np.empty_like(lengths)
    row_ids[np.argsort(lengths, kind="stable")] = group["number"].to_numpy()
    bin_starts = np.arange(len(lengths)) - positions_within_rows(
        np.fromiter(map(len, bins), np.int64)
    )
    group_offsets = prefix_sums(lengths)[:-1]
    offsets = group_offsets - group_offsets[bin_starts]
    return pa.table(
        {"number": row_ids, "sequence_id": row_ids[bin_starts], "offset": offsets}
    )
