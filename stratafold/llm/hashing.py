"""64-bit hashes of the words, lines and shingles in a batch of texts, for use on executors."""

import numpy as np

from stratafold.llm.ragged import Ragged, positions_within_rows, prefix_sums

# Batches of this size keep the intermediate arrays in the CPU cache.
BATCH_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MULTIPLIERS[1])
    return values ^ (values >> 31)


def word_hashes(texts: Ragged) -> Ragged:
    """Hash each token delimited by ASCII whitespace, ignoring ASCII case."""
    data = texts.values
    lowercased = data + _in_byte_range(data, "A", "Z") * np.uint8(32)
    is_space = (data == ord(" ")) | _in_byte_range(data, "\t", "\r")
    return _hash_delimited_tokens(Ragged(lowercased, texts.offsets), is_space)


def line_hashes(texts: Ragged) -> Ragged:
    """Hash each non-empty line."""
    return _hash_delimited_tokens(texts, texts.values == ord("\n"))


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Hash each shingle of `width` words. Shorter texts give one shingle, and empty texts none."""
    num_words = len(words.values)
    words_left = np.repeat(words.offsets[1:], words.lengths) - np.arange(num_words)
    padded = np.concatenate([words.values, np.zeros(width, np.uint64)])
    hashes = words.values
    for offset in range(1, width):
        hashes = hashes * np.uint64(_GOLDEN_RATIO_64) + padded[
            offset : offset + num_words
        ] * (words_left > offset)
    return Ragged(mix64(hashes), words.offsets).where(
        (words_left >= width) | words.is_first()
    )


def _in_byte_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _hash_delimited_tokens(texts: Ragged, is_separator: np.ndarray) -> Ragged:
    """Hash the tokens between separators, reading eight bytes at a time."""
    is_first = texts.is_first()
    starts = np.flatnonzero(~is_separator & (is_first | np.roll(is_separator, 1)))
    lengths = (
        np.flatnonzero(~is_separator & np.roll(is_first | is_separator, -1))
        + 1
        - starts
    )

    padded = np.concatenate([texts.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(texts.values), "<u8", padded, strides=(1,))
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = positions_within_rows(chunk_counts) * 8
    excess_bytes = np.maximum(chunk_offsets + 8 - np.repeat(lengths, chunk_counts), 0)
    chunks = uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets] << (
        excess_bytes * 8
    ).view(np.uint64)

    chunk_hashes = mix64(mix64(chunks) + chunk_offsets.view(np.uint64))
    hashes = mix64(
        Ragged(chunk_hashes, prefix_sums(chunk_counts)).sums(chunk_hashes)
        + lengths.view(np.uint64)
    )
    return Ragged(hashes, np.searchsorted(starts, texts.offsets))
