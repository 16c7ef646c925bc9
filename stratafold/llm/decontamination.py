"""Detect benchmark items in documents by MinHash containment search, using only built-in functions.

A document contains an item if it has most of the item's word shingles. A short item and a long
document have a Jaccard similarity near 0, so symmetric signatures miss the match. Instead, each
item gets a bottom-k MinHash sketch, and a document probes the sketches with all of its hashes that
are small enough to appear in one (Koslicki and Zabeti, 2019).

Items are partitioned by size, in powers of two (Zhu et al., 2016). A partition's upper bound sets
its k, which exceeds the number of shingles that a containing document may lack, so there are no
false negatives. Its lower bound is used to skip documents that are too short to match.
"""

from collections.abc import Callable, Iterable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    asc_nulls_first,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stratafold.llm.expressions import (
    ceil_fraction_of,
    to_exact_fraction,
    indices,
    let,
    words,
)
from stratafold.llm.frames import Counted
from stratafold.scratch import stage

# A containing document matches at least this many sketch hashes, which rarely happens by chance.
_EXTRA_SKETCH_HASHES = 3
# A shingle shared by more items than this is template text. Sketches use it only as a last resort;
# otherwise every document with that phrase would join to all of those items.
_TEMPLATE_ITEM_THRESHOLD = 8


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    min_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find document-item pairs where the document has at least `threshold` of the item's shingles.

    `items` has `item_id` and `text`. Shingles are `width` consecutive words, ignoring case and
    punctuation. The result has the document's id, `item_id`, the item's `n_shingles`, `n_shared`
    and their ratio `containment`, computed from the actual words rather than their hashes.

    Items shorter than `width` words must appear in full. Items shorter than `min_words` would match
    by chance, so they are skipped, as are items with null text. Null and empty documents never
    match, and long documents are not truncated. Rows that share a document id count as one
    document, rows with a null id are dropped, and duplicate items are reported once. If either
    input is empty, so is the result. Other columns are ignored, regardless of their names.
    """
    min_containment = to_exact_fraction(threshold)
    texts = docs.select(
        col(id_column).alias("id"), col(text_column).alias("text")
    ).dropna()
    prepared_items = _prepare_benchmark_items(items, width, min_words, min_containment)
    sketches = Counted.stage(_build_item_sketches(prepared_items, min_containment))
    # Safe to collect: there is at most one size partition per width and power of two.
    size_partitions = (
        sketches.rows.groupBy("width", "upper_bound")
        .agg(F.min("needed").alias("needed"), F.max("hash").alias("ceiling"))
        .collect()
    )
    widths = sorted({partition.width for partition in size_partitions} or {width})

    def build_probes(tokens: Column) -> Column:
        max_hashes = [
            when(size(tokens) >= part.needed, part.ceiling) for part in size_partitions
        ]
        max_hash = array_max(array(*max_hashes).cast("array<bigint>"))
        hashes = _build_shingles(tokens, widths, xxhash64)
        return struct(max_hash.alias("ceiling"), hashes.alias("hashes"))

    candidates = Counted.stage(
        texts.select("id", inline(transform(array(words(col("text"))), build_probes)))
        .select("id", "ceiling", explode("hashes").alias("hash"))
        .where("hash <= ceiling")
        .join(sketches.for_join("hash", "item", "required"), "hash")
        .groupBy("id", "item", "required")
        .count()
        .where("count >= required")
        .select("id", "item")
    )
    return _verified(candidates, texts, prepared_items, widths).withColumnRenamed(
        "id", id_column
    )


def _build_shingles(
    tokens: Column, widths: Iterable[int], combine: Callable[..., Column]
) -> Column:
    def build_for_width(width: int) -> Column:
        starts = indices(0, size(tokens) - width + 1)
        return transform(
            starts,
            lambda start: combine(*(tokens[start + offset] for offset in range(width))),
        )

    return concat(*map(build_for_width, widths))


def _join_words(*parts: Column) -> Column:
    return concat_ws(" ", *parts)


def _phrase_hash(phrase: Column) -> Column:
    """Hash a phrase's words. Spark hashes arrays element by element, so this matches the probe hash."""
    return xxhash64(split(phrase, " "))


def _prepare_benchmark_items(
    items: DataFrame, width: int, min_words: int, min_containment: Fraction
) -> DataFrame:
    """Deduplicate items and add a surrogate key, their shingles and the count needed for a match."""

    def build_item_shingles(tokens: Column) -> Column:
        distinct_shingles = array_distinct(
            _build_shingles(tokens, [width], _join_words)
        )
        return when(size(tokens) > width, distinct_shingles).otherwise(
            array(_join_words(tokens))
        )

    return stage(
        items.select("item_id", words(col("text")).alias("words"))
        .where(size("words") >= max(min_words, 1))
        .distinct()
        .select(
            monotonically_increasing_id().alias("item"),
            "item_id",
            least(size("words"), lit(width)).alias("width"),
            let(col("words"), build_item_shingles).alias("shingles"),
        )
        .withColumn("size", size("shingles").cast("bigint"))
        .withColumn("needed", ceil_fraction_of(min_containment, col("size")))
    )


def _build_item_sketches(
    prepared_items: DataFrame, min_containment: Fraction
) -> DataFrame:
    """Return one row per item and sketch `hash`, with the match count `required` of a candidate."""
    hashes = prepared_items.select(
        "item",
        "width",
        "size",
        "needed",
        expr("shiftleft(1L, length(bin(size - 1))) AS upper_bound"),
        explode(transform("shingles", _phrase_hash)).alias("hash"),
    )
    template_hashes = stage(
        hashes.groupBy("hash").count().where(col("count") > _TEMPLATE_ITEM_THRESHOLD)
    )
    upper_bound = col("upper_bound")
    sketch_size = least(
        "size",
        upper_bound
        - ceil_fraction_of(min_containment, upper_bound)
        + _EXTRA_SKETCH_HASHES,
    )
    rank_window = Window.partitionBy("item").orderBy(asc_nulls_first("count"), "hash")
    return (
        hashes.join(template_hashes, "hash", "left")
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= sketch_size)
        .withColumn("required", sketch_size - col("size") + col("needed"))
    )


def _verified(
    candidates: Counted,
    texts: DataFrame,
    prepared_items: DataFrame,
    widths: Iterable[int],
) -> DataFrame:
    """Verify candidates by counting shared shingles. Only shingles found in an item are shuffled."""
    item_hashes = Counted.stage(
        prepared_items.select(
            explode(transform("shingles", _phrase_hash)).alias("hash")
        )
    )

    def build_hashed_shingle(*parts: Column) -> Column:
        return struct(
            xxhash64(*parts).alias("hash"), _join_words(*parts).alias("shingle")
        )

    doc_shingles = let(
        words(col("text")),
        lambda tokens: _build_shingles(tokens, widths, build_hashed_shingle),
    )
    matched_shingles = (
        texts.join(candidates.for_join("id"), "id", "left_semi")
        .select("id", inline(doc_shingles))
        .join(item_hashes.for_join("hash"), "hash", "left_semi")
    )
    pair_columns = ["id", "item", "item_id", "size", "needed"]
    return (
        candidates.rows.join(prepared_items, "item")
        .select(*pair_columns, explode("shingles").alias("shingle"))
        .join(matched_shingles, ["id", "shingle"], "left_semi")
        .groupBy(*pair_columns)
        .agg(count("*").alias("n_shared"))
        .where("n_shared >= needed")
        .select("id", "item_id", col("size").alias("n_shingles"), "n_shared")
        .withColumn("containment", col("n_shared") / col("n_shingles"))
    )
