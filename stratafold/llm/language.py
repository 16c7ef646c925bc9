"""Language identification using prediction by partial matching (Cleary and Witten, 1984).

Each language has a tree of byte contexts with counts of the bytes that follow them. A text is
assigned to the language whose static tree encodes it in the fewest bits. Texts are first
lowercased, and every run of ASCII digits, punctuation and whitespace is collapsed to one space.

A byte n-gram is packed into an integer with its last byte least significant. A node key adds a
sentinel bit above the first byte, so dropping the last byte gives the key of its context. The root
has key 1.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    lit,
    make_valid_utf8,
    shiftright,
    when,
)

from stratafold.llm.frames import Counted
from stratafold.llm.memory import release_unused
from stratafold.llm.ragged import Ragged
from stratafold.scratch import stage

UNDETERMINED = "und"
MAX_ORDER = 6

_WINDOW_BYTES = 1 << 19
# This byte never occurs in UTF-8, so it can pad the context before the start of a text.
_PADDING_BYTE = 0xFF
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


class ContextTree:
    """Static PPM model for one language, with escape method C and exclusions (Moffat, 1990)."""

    def __init__(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        order: int,
        pruned_weights: np.ndarray | None = None,
    ) -> None:
        """Build the tree from ascending `keys`, which must include the suffixes of every n-gram.

        `pruned_weights` holds, for each key, the weight pruned from its context. It is added to the
        escape count, preserving the context's total and the probabilities of the remaining bytes.
        """
        self.keys = keys
        self.counts = counts
        self.order = order
        self.contexts, context_starts, child_counts = np.unique(
            keys >> 8, return_index=True, return_counts=True
        )
        self.escapes = (
            child_counts
            if pruned_weights is None
            else child_counts + pruned_weights[context_starts]
        )
        self.unknown_bytes = 256 - child_counts[0]
        self.totals = np.add.reduceat(counts, context_starts)
        # After an escape, bytes seen in this context are excluded from the next shorter context.
        suffix_counts = np.zeros_like(counts)
        for length in range(2, order + 2):
            level_mask = keys // 256**length == 1
            suffix_indices = np.searchsorted(
                keys, _encode_ngram_key(keys[level_mask], length - 1)
            )
            suffix_counts[level_mask] = counts[suffix_indices]
        self.excluded = np.add.reduceat(suffix_counts, context_starts)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits needed for each n-gram's last byte, given the preceding `order` bytes."""
        bits = np.zeros(len(ngrams))
        pending, excluded = np.arange(len(ngrams)), 0
        for length in range(self.order + 1, 0, -1):
            keys = _encode_ngram_key(ngrams[pending], length)
            context_idx, has_context = _search_sorted(self.contexts, keys >> 8)
            node_idx, has_byte = _search_sorted(self.keys, keys)
            total = self.totals[context_idx] - excluded + self.escapes[context_idx]
            symbol_count = np.where(
                has_byte, self.counts[node_idx], self.escapes[context_idx]
            )
            bits[pending] += np.log2(np.where(has_context, total / symbol_count, 1))
            excluded = (self.excluded[context_idx] * has_context)[~has_byte]
            pending = pending[~has_byte]
        bits[pending] += np.log2(self.unknown_bytes)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model holding one context tree per language name."""

    trees: dict[str, ContextTree]
    order: int

    def guess(self, text: Column) -> Column:
        """Return a struct of `lang_pred`, `score` and `bits_per_byte`; see `identify_languages`."""

        @arrow_udf("lang_pred string, score double, bits_per_byte double")
        def predict_language(texts: pa.Array) -> pa.Array:
            return self._guesses(texts)

        return predict_language(make_valid_utf8(text))

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits per language, and the number of bytes encoded."""
        bits = np.zeros((len(texts), len(self.trees)))
        byte_counts = np.zeros(len(texts))
        for first_row, ngrams in _iter_byte_ngrams(texts, self.order):
            dict_encoded = pc.dictionary_encode(ngrams.values)
            distinct_ngrams = dict_encoded.dictionary.to_numpy()
            indices = dict_encoded.indices.to_numpy().astype(np.intp)
            nonempty_rows = np.flatnonzero(ngrams.lengths)
            byte_counts[first_row + nonempty_rows] += ngrams.lengths[nonempty_rows]
            for language_idx, tree in enumerate(self.trees.values()):
                ngram_bits = tree.code_lengths(distinct_ngrams).take(indices)
                bits[first_row + nonempty_rows, language_idx] += np.add.reduceat(
                    ngram_bits, ngrams.offsets[nonempty_rows]
                )
        return bits, byte_counts

    def _guesses(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        is_scorable = _has_letter(texts).to_numpy(zero_copy_only=False) & bool(
            self.trees
        )
        if is_scorable.any():
            bits, byte_counts = (
                values[is_scorable] for values in self.code_lengths(texts)
            )
            min_bits = bits.min(axis=1)
            labels[is_scorable] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)
            ]
            scores[is_scorable] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[is_scorable] = min_bits / byte_counts
        columns = [
            pa.array(labels, pa.string()),
            pa.array(scores),
            pa.array(bits_per_byte, mask=~is_scorable),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )


def train_language_model(
    docs: DataFrame,
    order: int = 4,
    max_nodes: int = 1_000_000,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Train a model by counting contexts of up to `order` bytes in all labeled texts, untruncated.

    The model is sent to every task, so it is capped at `max_nodes` nodes. Above the cap, each
    language gets an equal budget and keeps its most frequent nodes. Pruned counts move to the
    context's escape count, which preserves its total, and pruned bytes are encoded by escaping.
    Rows with a null label or no letters are ignored, and duplicate rows are counted each time.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be 0 to {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_unused()
        for batch in batches:
            yield from _count_byte_ngrams(batch, order)

    labeled_docs = docs.select(
        col(label_column).cast("string").alias("language"),
        make_valid_utf8(text_column).alias("text"),
    ).where("language IS NOT NULL")
    keys = array(
        *(_encode_ngram_key(col("run"), length) for length in range(1, order + 2))
    )
    nodes = Counted.stage(
        labeled_docs.mapInArrow(
            count_ngrams, "language string, run bigint, count bigint"
        )
        .groupBy("language", "run")
        .agg(F.sum("count").alias("count"))
        .select("language", explode(keys).alias("key"), "count")
        .groupBy("language", "key")
        .agg(F.sum("count").alias("count"))
    )
    unpruned_nodes = nodes.rows.withColumn("pruned", lit(0))
    model_nodes = (
        unpruned_nodes
        if nodes.count <= max_nodes
        else _prune_context_trees(nodes.rows, max_nodes)
    )
    table = model_nodes.toArrow().sort_by("key")
    trees = {}
    for language in sorted(pc.unique(table["language"]).to_pylist()):
        language_nodes = table.filter(pc.equal(table["language"], language))
        keys, counts, pruned_weights = (
            language_nodes[name].to_numpy() for name in ("key", "count", "pruned")
        )
        trees[language] = ContextTree(keys, counts, order, pruned_weights)
    return LanguageModel(trees, order)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte` to every row, without a shuffle.

    `score` is the posterior probability of the predicted language under a uniform prior. Ties are
    broken by language name. `bits_per_byte` measures how well the predicted language fits: near 8
    or above, the text resembles none of the model's languages. Texts that are null, empty or have
    no letters get `und`, score 0 and a null `bits_per_byte`, as do all texts if the model is empty.

    Texts are never truncated, and duplicate rows are preserved. Empty input returns an empty
    result. Other columns pass through, but existing columns with the three new names are replaced.
    """
    prediction = model.guess(col(text_column))
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "bits_per_byte")}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.0,
    max_bits_per_byte: float = 8.0,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows, unchanged, whose text is in one of `languages` (by default, any in the model).

    The predicted language must score at least `min_score` and encode the text within
    `max_bits_per_byte`. Texts that are null, empty or have no letters are dropped. An empty model
    keeps all other rows, unless `languages` is specified.
    """
    text = col(text_column)
    if not model.trees and languages is None:
        return docs.where(text.rlike(r"\p{L}"))
    prediction = model.guess(text)
    condition = (prediction["score"] >= min_score) & (
        prediction["bits_per_byte"] <= max_bits_per_byte
    )
    if languages is not None:
        condition &= prediction["lang_pred"].isin(*languages)
    return docs.where(condition)


def _prune_context_trees(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Prune each tree at a minimum count. Shorter contexts are never rarer, so no node is orphaned.

    `pruned` is the weight removed from a node's context: the count of each dropped byte, plus the 1
    that byte contributed to the escape count.
    """
    nodes_per_language = max_nodes // nodes.select("language").distinct().count()
    count_histogram = nodes.groupBy("language", "count").agg(count("*").alias("nodes"))
    cumulative_nodes = F.sum("nodes").over(
        Window.partitionBy("language").orderBy(desc("count"))
    )
    min_counts = (
        count_histogram.withColumn("reached", cumulative_nodes)
        .where(col("reached") <= nodes_per_language)
        .groupBy("language")
        .agg(F.min("count").alias("floor"))
    )
    pruned_weight = when(col("count") < col("floor"), col("count") + 1).otherwise(0)
    context_window = Window.partitionBy("language", shiftright("key", 8))
    return (
        nodes.join(stage(min_counts), "language")
        .withColumn("pruned", F.sum(pruned_weight).over(context_window))
        .where("count >= floor")
        .drop("floor")
    )


def _count_byte_ngrams(batch: pa.RecordBatch, order: int) -> Iterator[pa.RecordBatch]:
    has_letter = _has_letter(batch["text"])
    for language in pc.unique(batch["language"]):
        texts = batch["text"].filter(
            pc.and_(has_letter, pc.equal(batch["language"], language))
        )
        for _, ngrams in _iter_byte_ngrams(texts, order):
            distinct_ngrams, counts = pc.value_counts(ngrams.values).flatten()
            columns = [pa.repeat(language, len(counts)), distinct_ngrams, counts]
            yield pa.record_batch(columns, ["language", "run", "count"])


def _iter_byte_ngrams(texts: pa.Array, order: int) -> Iterator[tuple[int, Ragged]]:
    """Yield n-grams of `order` + 1 bytes in windows of bounded size, which may split a text.

    Each window is paired with the index in `texts` of its first row.
    """
    first_row = 0
    for batch in Ragged.of_texts(texts).batches(_WINDOW_BYTES):
        normalized = _normalize_texts(batch)
        sliding_view = np.ndarray(
            len(normalized.values) - 7, ">i8", normalized.values, strides=(1,)
        )
        windows = np.array_split(
            sliding_view, max(1, round(len(normalized.values) / _WINDOW_BYTES))
        )
        start = 7
        for window in windows:
            ngrams = window & (256 ** (order + 1) - 1)
            offsets = np.clip(normalized.offsets - start, 0, len(ngrams))
            is_text = normalized.values[start : start + len(ngrams)] != _PADDING_BYTE
            yield first_row, Ragged(ngrams, offsets).where(is_text)
            start += len(ngrams)
        first_row += len(batch)


def _normalize_texts(texts: Ragged) -> Ragged:
    """Lowercase each text, collapse separators, wrap it in spaces and prepend 7 padding bytes."""
    binary_type = pa.large_binary()
    lowercased = pc.utf8_lower(texts.to_binary().view(pa.large_string())).view(
        binary_type
    )
    padding, space, empty = pa.array(
        [bytes([_PADDING_BYTE]) * 7, b" ", b""], binary_type
    )
    padded = Ragged.of_texts(
        pc.binary_join_element_wise(padding, lowercased, empty, space)
    )
    normalized = np.frombuffer(
        padded.values.tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8
    )
    is_space = normalized == ord(" ")
    return Ragged(normalized, padded.offsets).where(~(is_space & np.roll(is_space, 1)))


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


def _encode_ngram_key(ngrams: np.ndarray | Column, length: int) -> np.ndarray | Column:
    return ngrams % 256**length + 256**length


def _search_sorted(
    sorted_keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.minimum(
        np.searchsorted(sorted_keys, lookup_keys), len(sorted_keys) - 1
    )
    return positions, sorted_keys[positions] == lookup_keys
