"""Exact near-duplicate clustering with a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

When all shingle sets are sorted in the same global order, any two sets that meet the similarity
threshold share a shingle in their short prefixes. None of these steps introduces false negatives:

1. Deduplicate documents with identical sets, keeping the lowest id as the representative.
2. Prune sets that have too many shingles found in no other set. Counting only a fixed fraction of
   the hash range is enough to prune most documents, at a fraction of the shuffle cost.
3. Sort each remaining set with frequent shingles last, and group sets by prefix and size. Groups
   that share a prefix shingle and pass the length and position filters are expanded into their
   members and verified.
4. Skip verifying pairs that are already connected, since only the components are needed. Each
   group is first compared with one central neighbor, which connects a large cluster of near
   duplicates in linear work. The full join then only generates pairs across different components.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from stratafold.llm.components import find_connected_components
from stratafold.llm.expressions import ceil_fraction_of, to_exact_fraction
from stratafold.llm.frames import Counted, deduplicate_by_id
from stratafold.llm.hashing import BATCH_BYTES, mix64, shingle_hashes, word_hashes
from stratafold.llm.memory import release_unused
from stratafold.llm.ragged import Ragged
from stratafold.scratch import stage
from stratafold.session import get_shuffle_partitions

# Step 2 samples this multiple of the largest fraction of unique shingles a matching set can have.
_COUNTING_MARGIN = Fraction(3, 2)
# Shingles in at most this many sets yield few candidates, so they need no ordering by frequency.
_RARE_SHINGLE_MAX_SETS = 4

_SHINGLE_SET_SCHEMA = "id bigint, size bigint, digest struct<high: bigint, low: bigint>, hashes array<bigint>"


def near_duplicate_classes(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its integer id, `n_shingles` and `component_id`.

    Each document is represented by its distinct shingles of `width` words, split on ASCII
    whitespace with A-Z lowercased. A text with fewer words yields a single shingle. Shingles are
    compared by 64-bit hash. Two documents match if their Jaccard similarity is at least
    `threshold`, and `component_id` is the lowest id in the document's connected component.

    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated.
    Duplicate ids are resolved by keeping the maximum text value, and rows with a null id are
    dropped. Empty input returns an empty result. Other columns are ignored, regardless of name.
    """
    min_similarity = to_exact_fraction(threshold)
    columns = col(id_column).cast("bigint"), col(text_column).cast("string")
    texts = deduplicate_by_id(docs.select(*columns).toDF("id", "text"), "id")

    sample_fraction = min(_COUNTING_MARGIN * (1 - min_similarity), Fraction(1))
    sampled_sets = stage(_build_shingle_sets(texts, width, sample_fraction))
    duplicates = Counted.stage(_find_exact_duplicates(sampled_sets))
    distinct_sets = sampled_sets.where("size > 0").join(
        duplicates.for_join("id"), "id", "left_anti"
    )
    candidate_ids = Counted.stage(_find_candidate_ids(distinct_sets, min_similarity))
    shingle_sets = stage(
        _build_shingle_sets(
            texts.join(candidate_ids.for_join("id"), "id", "left_semi"), width
        )
    )

    components = _GroupedPrefixJoin(shingle_sets, min_similarity).classes()
    duplicate_labels = duplicates.rows.join(
        components.toDF("original", "component_id"), "original", "left"
    )
    labels = components.union(
        duplicate_labels.select("id", coalesce("component_id", "original"))
    )
    return sampled_sets.join(labels, "id", "left").select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        coalesce("component_id", "id").alias("component_id"),
    )


def _build_shingle_sets(
    texts: DataFrame, width: int, sample_fraction: Fraction = Fraction(1)
) -> DataFrame:
    """Return each set's `size`, 128-bit `digest` and sorted `hashes` in the sampled hash range."""
    max_hash = max(int(sample_fraction * 2**64) - 1, 0)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"]
            for text_batch in Ragged.of_texts(batch["text"]).batches(BATCH_BYTES):
                shingle_sets = shingle_hashes(word_hashes(text_batch), width).distinct()
                digest_halves = np.stack(
                    [
                        shingle_sets.sums(shingle_sets.values),
                        shingle_sets.sums(mix64(shingle_sets.values)),
                    ]
                )
                sampled = shingle_sets.where(shingle_sets.values <= max_hash)
                columns = {
                    "id": ids[: len(text_batch)],
                    "size": shingle_sets.lengths,
                    "digest": pa.StructArray.from_arrays(
                        digest_halves.view(np.int64), ["high", "low"]
                    ),
                    "hashes": Ragged(
                        sampled.values.view(np.int64), sampled.offsets
                    ).to_lists(),
                }
                yield pa.record_batch(columns)
                ids = ids[len(text_batch) :]
        release_unused()

    return texts.mapInArrow(shingle_batches, _SHINGLE_SET_SCHEMA)


def _find_exact_duplicates(shingle_sets: DataFrame) -> DataFrame:
    """Map each duplicate's `id` to its `original`, the lowest id with the same shingle set."""
    digests = shingle_sets.where("size > 0").select("id", "digest")
    id_ranges = digests.groupBy("digest").agg(
        F.min("id").alias("original"), F.max("id").alias("last")
    )
    originals = stage(id_ranges.where("original < last").select("digest", "original"))
    return (
        digests.join(originals, "digest")
        .where("id > original")
        .select("id", "original")
    )


def _find_candidate_ids(distinct_sets: DataFrame, share: Fraction) -> DataFrame:
    """Return the ids of sets that could overlap another enough to reach similarity `share`."""
    unique_shingles = (
        distinct_sets.select("id", explode("hashes").alias("hash"))
        .groupBy("hash")
        .agg(F.min("id").alias("id"), count("*").alias("sets"))
        .where("sets = 1")
        .select("id", lit(-1).alias("allowance"))
    )
    allowances = distinct_sets.select(
        "id", col("size") - ceil_fraction_of(share, col("size"))
    )
    net_allowances = (
        unique_shingles.union(allowances)
        .groupBy("id")
        .agg(F.sum("allowance").alias("allowance"))
    )
    return net_allowances.where("allowance >= 0").select("id")


class _GroupedPrefixJoin:
    """Prefix join over staged, distinct shingle sets. Each group is keyed by its lowest id."""

    def __init__(self, shingle_sets: DataFrame, share: Fraction) -> None:
        self.sets, self.share = shingle_sets, share
        prefixes = stage(self._prefixes())
        groups = stage(
            prefixes.groupBy("size", "prefix").agg(
                F.min("id").alias("group"), count("*").alias("members")
            )
        )
        self.members = stage(
            prefixes.join(groups, ["size", "prefix"]).select("id", "group")
        )

        exploded_prefix = posexplode("prefix").alias("position", "hash")
        postings = groups.select("group", "members", "size", exploded_prefix)
        # A shingle's `centre` is the group with the fewest rarer shingles ahead of it in the prefix.
        shared_shingles = stage(
            postings.groupBy("hash")
            .agg(
                F.sum("members").alias("crowd"),
                F.min(struct("position", "group", "size")).alias("centre"),
            )
            .where("crowd > 1")
        )
        self.entries = stage(postings.join(shared_shingles, "hash"))

    def classes(self) -> DataFrame:
        """Return the `component_id` of every `id` with at least one match."""
        components = find_connected_components(
            self._verified(self._pairs_with_centres())
        )
        cross_edges = Counted.stage(self._verified(self._pairs_still_apart(components)))
        return (
            find_connected_components(cross_edges.rows.union(components))
            if cross_edges.count
            else components
        )

    def _prefixes(self) -> DataFrame:
        """Return each set's prefix, ordering rare shingles by hash, then frequent ones by count."""
        occurrences = self.sets.select("id", explode("hashes").alias("hash"))
        frequent_shingles = Counted.stage(
            occurrences.groupBy("hash")
            .count()
            .where(f"count > {_RARE_SHINGLE_MAX_SETS}")
        )
        frequent_by_id = (
            occurrences.join(frequent_shingles.for_join("hash", "count"), "hash")
            .groupBy("id")
            .agg(
                sort_array(collect_list(struct("count", "hash")))["hash"].alias(
                    "common"
                )
            )
        )
        frequent_hashes = coalesce("common", array())
        ordered_hashes = concat(
            array_except("hashes", frequent_hashes), frequent_hashes
        )
        prefix_length = col("size") - ceil_fraction_of(self.share, col("size")) + 1
        prefix = F.slice(ordered_hashes, 1, prefix_length.cast("int")).alias("prefix")
        return self.sets.join(frequent_by_id, "id", "left").select("id", "size", prefix)

    def _may_link(self, left: Column, right: Column) -> Column:
        """Apply the length and position filters: both sets need enough shingles from here on."""
        max_overlap = least(
            left["size"] - left["position"], right["size"] - right["position"]
        )
        return self._suffices(max_overlap, left["size"] + right["size"])

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        denominator = self.share.denominator
        numerator = self.share.numerator
        return overlap * (denominator + numerator) >= total_size * numerator

    def _pairs_with_centres(self) -> DataFrame:
        """Pair each member with its group's lowest id and its most shared shingle's `centre`."""
        centre = col("centre")
        neighbors = (
            self.entries.where(centre["group"] != col("group"))
            .where(self._may_link(struct("size", "position"), centre))
            .groupBy("group")
            .agg(F.max(struct("crowd", "centre.group"))["group"].alias("neighbour"))
        )
        dst_ids = explode(array("group", "neighbour")).alias("dst")
        with_neighbors = self.members.join(stage(neighbors), "group", "left")
        return with_neighbors.select(col("id").alias("src"), dst_ids)

    def _pairs_still_apart(self, components: DataFrame) -> DataFrame:
        """Return all candidate pairs whose members are in different `components`.

        At least one side of such a pair is outside the shared shingle's most frequent component.
        Joining only from that side avoids generating pairs within the most frequent component.
        """
        members = stage(
            self.members.join(components, "id", "left").select(
                "id", "group", coalesce("component_id", "id").alias("class")
            )
        )
        postings = stage(
            self.entries.join(
                members.select("group", "class").distinct(), "group"
            ).select("hash", struct("group", "class", "size", "position").alias("cell"))
        )
        cross_component_shingles = stage(
            postings.groupBy("hash", "cell.class")
            .count()
            .groupBy("hash")
            .agg(max_by("class", "count").alias("major"), count("*").alias("classes"))
            .where("classes > 1")
        )
        minority_postings = stage(
            postings.join(cross_component_shingles, "hash")
            .where("cell.class != major")
            .select("hash", "major", col("cell").alias("minor"))
        )
        group_pairs = stage(
            minority_postings.join(postings, "hash")
            .where("cell.class = major OR cell.class < minor.class")
            .where(self._may_link(col("minor"), col("cell")))
            .select("minor.group", "minor.class", "cell.group", "cell.class")
            .toDF("group", "class", "other_group", "other_class")
            .distinct()
        )
        src_members = members.toDF("src", "other_group", "other_class")
        return (
            group_pairs.join(members.withColumnRenamed("id", "dst"), ["group", "class"])
            .join(src_members, ["other_group", "other_class"])
            .select("src", "dst")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs (`src`, `dst`) whose full sets meet the similarity threshold.

        One `dst` can be paired with an entire cluster, which skews the join. The join key is salted
        with `lane`, so each `dst` set is shuffled once per salt value instead of once per pair.
        """
        salt = pmod(xxhash64("src"), get_shuffle_partitions(candidates.sparkSession))
        pairs = Counted.stage(
            candidates.where("src != dst").distinct().withColumn("lane", salt)
        )
        if not pairs.count:
            return pairs.rows.drop("lane")
        salted_keys = Counted(pairs.rows.select("dst", "lane").distinct(), pairs.count)
        shingle_sets = self.sets.select("id", "hashes")
        src_sets = shingle_sets.toDF("src", "one").join(
            pairs.for_join("src", "dst", "lane"), "src"
        )
        dst_sets = shingle_sets.toDF("dst", "other").join(
            salted_keys.for_join("dst", "lane"), "dst"
        )
        overlap = size(array_intersect("one", "other")).cast("bigint")
        return (
            src_sets.join(dst_sets.hint("merge"), ["dst", "lane"])
            .where(self._suffices(overlap, size("one").cast("bigint") + size("other")))
            .select("src", "dst")
        )
