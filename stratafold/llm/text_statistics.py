"""Document-level features that distinguish prose from lists, noise, all-caps and repetitive text."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from stratafold.llm.hashing import BATCH_BYTES, line_hashes, shingle_hashes, word_hashes
from stratafold.llm.ragged import Ragged

# Each of these statistics is the fraction of a text's bytes that belong to the given class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+/=@\\^_`|~",
    "non_ascii": bytes(range(0x80, 0x100)),
}

STATISTICS = (
    *_BYTE_CLASSES,
    "words",
    "bytes_per_word",
    "words_per_line",
    "repeated_words",
    "repeated_neighbours",
    "repeated_trigrams",
    "repeated_lines",
)


def text_statistics(text: Column) -> Column:
    """Return a struct with a finite value per name in `STATISTICS`; all 0 for null or empty text.

    The `repeated_*` fields are the fractions of duplicate words, consecutive duplicate words,
    duplicate word trigrams and duplicate lines, not counting first occurrences.
    """

    @arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in Ragged.of_texts(batch).batches(BATCH_BYTES):
                stats = _compute_statistics(texts)
                yield pa.StructArray.from_arrays(
                    [stats[name] for name in STATISTICS], STATISTICS
                )

    return statistics_udf(text.cast("string"))


def _compute_statistics(texts: Ragged) -> dict[str, np.ndarray]:
    histograms = np.array([np.bincount(text, minlength=256) for text in texts.rows()])
    words = word_hashes(texts)
    lines = line_hashes(texts)
    trigrams = shingle_hashes(words, 3)
    byte_fractions = {
        name: _safe_ratio(histograms[:, list(byte_values)].sum(axis=1), texts.lengths)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    return byte_fractions | {
        "words": words.lengths.astype(float),
        "bytes_per_word": _safe_ratio(texts.lengths, words.lengths),
        "words_per_line": _safe_ratio(words.lengths, lines.lengths),
        "repeated_words": _fraction_removed(words, words.distinct()),
        "repeated_neighbours": _fraction_removed(words, words.without_repeats()),
        "repeated_trigrams": _fraction_removed(trigrams, trigrams.distinct()),
        "repeated_lines": _fraction_removed(lines, lines.distinct()),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _fraction_removed(before: Ragged, after: Ragged) -> np.ndarray:
    return _safe_ratio(before.lengths - after.lengths, before.lengths)
