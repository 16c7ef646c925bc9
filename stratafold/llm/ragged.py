"""A batch of texts, or of lists derived from them, as flat NumPy arrays for use inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True, eq=False)
class Ragged:
    """Rows of unequal length: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """The UTF-8 bytes of each text. A null text has none."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        """A view of each row."""
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def batches(self, size: int) -> Iterator["Ragged"]:
        """Runs of whole rows with at most `size` values each. A longer row is a run of its own."""
        first = 0
        while first < len(self):
            start = self.offsets[first]
            last = max(
                first + 1, np.searchsorted(self.offsets, start + size, "right") - 1
            )
            offsets = self.offsets[first : last + 1]
            yield Ragged(self.values[start : offsets[-1]], offsets - start)
            first = last

    def where(self, wanted: np.ndarray) -> "Ragged":
        """The same rows with only the values that are flagged in `wanted`."""
        dropped_before = np.searchsorted(np.flatnonzero(~wanted), self.offsets)
        return Ragged(self.values[wanted], self.offsets - dropped_before)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Each row's total of `terms`, which has an entry for every value."""
        return np.diff(prefix_sums(terms)[self.offsets])

    def is_first(self) -> np.ndarray:
        """Flags the first value of each row."""
        flags = np.zeros(len(self.values) + 1, bool)
        flags[self.offsets] = True
        return flags[:-1]

    def without_repeats(self) -> "Ragged":
        """The same rows with every run of equal neighbours cut down to one."""
        return self.where(self.is_first() | (self.values != np.roll(self.values, 1)))

    def distinct(self) -> "Ragged":
        """The distinct values of each row, in ascending order."""
        ordered = Ragged(self.values.copy(), self.offsets)
        for row in ordered.rows():
            row.sort()
        return ordered.without_repeats()

    def to_lists(self) -> pa.Array:
        """The rows as an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """The memory of each row as an Arrow binary column."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def prefix_sums(terms: np.ndarray) -> np.ndarray:
    """Zero, then the total after each term. Applied to lengths, it gives offsets."""
    totals = np.cumsum(terms)
    return np.concatenate([np.zeros(1, totals.dtype), totals])


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """For rows of these lengths, the position of every value within its own row."""
    offsets = prefix_sums(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
