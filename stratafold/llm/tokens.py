"""Token counting and encoding in Arrow batches that are balanced by byte size.

Texts are split into segments at safe boundaries that no token can span: single spaces between two
non-whitespace characters and, if the tokenizer always splits there, between a letter and a full
stop or comma. This lets a long text span multiple batches. Because words repeat, each Python worker
caches encoded segments across the tasks of a job.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass, field
from functools import cached_property
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)

from stratafold.llm.memory import release_unused
from stratafold.llm.ragged import Ragged, prefix_sums

BATCH_BYTES = 1 << 19
_ENCODE_CALL_BYTES = 2 << 10
_MEMO_BYTES = 96 << 20
_CACHE_ENTRY_OVERHEAD_BYTES = 130
_TOKEN_ID_DTYPE = np.dtype("<u4")

# The separator contains a safe boundary, so it can never occur inside a segment.
_SEPARATOR = "{ }"
_PROBE_TEXT = (
    "It's a test of the  cuts,\n 12 345 of them: in New York , naïve 東京 (x) \t end "
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, broadcast with the job so executors need no local copy."""

    content: bytes = field(repr=False)
    is_sentencepiece: bool
    # Overrides the default per-worker cache size limit. A smaller cache means more re-encoding.
    memo_bytes: int | None = None

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load a `tokenizers` `.json` file or a `sentencepiece` `.model` file.

        `directory` defaults to the `TOKENIZER_DIR` environment variable. Raises `ValueError` if
        splitting a probe text at safe boundaries changes how the tokenizer encodes it.
        """
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{name} is neither a .json nor a .model file")
        vocabulary = cls(path.read_bytes(), path.suffix == ".model")
        encoder = Encoder(vocabulary)
        probe = Ragged.of_texts(pa.array([_PROBE_TEXT]))
        if not np.array_equal(
            encoder.ids(probe).values, encoder.library.encode([_PROBE_TEXT]).values
        ):
            raise ValueError(
                f"the tokens of {name} depend on more than the word they are in"
            )
        return vocabulary

    def for_workers(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Return a function that tasks call to get their Python worker's singleton `Encoder`.

        Workers retain broadcast values between tasks, so the encoder is cached in that value.
        """
        broadcast = spark.sparkContext.broadcast({"vocabulary": astuple(self)})

        def get_encoder() -> Encoder:
            if "encoder" not in broadcast.value:
                release_unused()
                broadcast.value["encoder"] = Encoder(
                    Vocabulary(*broadcast.value["vocabulary"])
                )
            return broadcast.value["encoder"]

        return get_encoder


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` columns. Only token counts are sent back to the JVM.

    BOS and EOS tokens are not added, and texts of any length are counted without truncation or
    padding. Special token strings in the text follow the tokenizer library's default behaviour.
    Null and empty texts have 0 bytes and 0 tokens, and duplicate rows are preserved. Empty input
    gives an empty result. Other columns are preserved, but existing `n_bytes` and `n_tokens`
    columns are overwritten.
    """
    get_encoder = vocabulary.for_workers(docs.sparkSession)

    @arrow_udf("bigint")
    def count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in Ragged.of_texts(batch).batches(BATCH_BYTES):
                yield pa.array(get_encoder().lengths(texts), pa.int64())

    text = coalesce(col(text_column), lit(""))
    n_bytes = octet_length(text).cast("bigint")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_udf(make_valid_utf8(text))}
    )


class Encoder:
    """Encodes batches of texts inside tasks, using a size-bounded cache of encoded segments."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    @cached_property
    def library(self) -> "_Tokenizers | _SentencePiece":
        """The tokenizer backend, loaded lazily on first use."""
        backend_cls = (
            _SentencePiece if self._vocabulary.is_sentencepiece else _Tokenizers
        )
        return backend_cls(self._vocabulary.content)

    def lengths(self, texts: Ragged) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments, text_offsets = self._cut(texts)
        sizes = [np.zeros(0, np.int64)]
        for batch in segments.batches(BATCH_BYTES):
            encodings, indices = self._look_up(batch)
            sizes.append(pc.binary_length(encodings).take(indices).to_numpy())
        return (
            np.diff(prefix_sums(np.concatenate(sizes))[text_offsets])
            // _TOKEN_ID_DTYPE.itemsize
        )

    def ids(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        segments, text_offsets = self._cut(texts)
        chunks = [
            pc.take(*self._look_up(batch)) for batch in segments.batches(BATCH_BYTES)
        ]
        ids = Ragged.of_texts(
            pa.chunked_array(chunks, pa.large_binary()).combine_chunks()
        )
        return Ragged(
            ids.values.view(_TOKEN_ID_DTYPE),
            ids.offsets[text_offsets] // _TOKEN_ID_DTYPE.itemsize,
        )

    def _cut(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        """Split texts at safe boundaries. Return the segments and each text's offset into them."""
        is_space = _spaces_between_words(texts)
        is_start = texts.is_first() | is_space
        if self.library.splits_off_stops:
            is_start |= _punctuation_after_letters(texts.values)
        segments = Ragged(texts.values, np.flatnonzero(np.append(is_start, True)))
        text_offsets = np.searchsorted(segments.offsets, texts.offsets)
        return (
            segments.where(~is_space) if self.library.adds_leading_space else segments
        ), text_offsets

    def _look_up(self, segments: Ragged) -> tuple[pa.Array, pa.Array]:
        """Return the distinct segments' token ids as bytes, and each segment's index into them."""
        if self._memo_bytes > (self._vocabulary.memo_bytes or _MEMO_BYTES):
            # Evict the newer half of the cache, since frequent segments tend to be cached early.
            self._memo = dict(islice(self._memo.items(), len(self._memo) // 2))
            sizes = map(len, chain(self._memo, self._memo.values()))
            self._memo_bytes = len(self._memo) * _CACHE_ENTRY_OVERHEAD_BYTES + sum(
                sizes
            )
        dict_array = pc.dictionary_encode(segments.to_binary())
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._memo.get, distinct), object, len(distinct))
        is_miss = np.equal(ids, None)
        misses = Ragged.of_texts(dict_array.dictionary.filter(is_miss))
        ids[is_miss] = np.fromiter(
            self._encode(distinct[is_miss], misses), object, len(misses)
        )
        self._memo.update(zip(distinct[is_miss], ids[is_miss], strict=True))
        return pa.array(ids, pa.large_binary()), dict_array.indices

    def _encode(self, segments: np.ndarray, ragged_segments: Ragged) -> Iterator[bytes]:
        strings = map(bytes.decode, segments)
        for batch in ragged_segments.batches(_ENCODE_CALL_BYTES):
            ids = self.library.encode(list(islice(strings, len(batch))))
            id_bytes, offsets = (
                ids.values.tobytes(),
                (ids.offsets * _TOKEN_ID_DTYPE.itemsize).tolist(),
            )
            self._memo_bytes += (
                len(batch) * _CACHE_ENTRY_OVERHEAD_BYTES
                + len(batch.values)
                + len(id_bytes)
            )
            yield from [id_bytes[start:stop] for start, stop in pairwise(offsets)]


class _Tokenizers:
    adds_leading_space = False

    def __init__(self, content: bytes) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if any(" " in token.strip() for token in added_tokens):
            raise ValueError("an added token reaches across a space")
        tokenizer.add_special_tokens([_SEPARATOR])
        self._separator = tokenizer.token_to_id(_SEPARATOR)

        pre_tokenizer = tokenizer.pre_tokenizer
        self.splits_off_stops = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and set(".,").isdisjoint("".join(added_tokens))
        )

    def encode(self, segments: list[str]) -> Ragged:
        """Encode segments as one delimited sequence, which is cheaper than one sequence each."""
        joined = _SEPARATOR.join([*segments, ""])
        (encoding,) = self._tokenizer.encode_batch_fast(
            [joined], add_special_tokens=False
        )
        ids = np.array(encoding.ids, _TOKEN_ID_DTYPE)
        end_offsets = np.flatnonzero(ids == self._separator)
        return Ragged(ids, np.append(0, end_offsets)).where(ids != self._separator)


class _SentencePiece:
    adds_leading_space = True
    splits_off_stops = False

    def __init__(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self._processor = SentencePieceProcessor(model_proto=content)

    def encode(self, segments: list[str]) -> Ragged:
        """Return the token ids of each segment."""
        ids = self._processor.encode(segments, num_threads=1)
        lengths = np.fromiter(map(len, ids), np.int64)
        return Ragged(
            np.fromiter(chain.from_iterable(ids), _TOKEN_ID_DTYPE), prefix_sums(lengths)
        )


def _spaces_between_words(texts: Ragged) -> np.ndarray:
    """Return a mask of spaces that have a visible character on both sides within the same text."""
    padded = np.pad(texts.values, 3)
    # Non-ASCII whitespace in UTF-8 is two bytes with lead byte C2, or three with E1, E2 or E3.
    is_lead_of_2 = padded == 0xC2
    is_lead_of_3 = (padded >= 0xE1) & (padded <= 0xE3)
    is_visible = padded > ord(" ")
    visible_before = is_visible[2:-4] & ~is_lead_of_2[1:-5] & ~is_lead_of_3[:-6]
    visible_after = (is_visible & ~is_lead_of_2 & ~is_lead_of_3)[4:-2]
    is_first = texts.is_first()
    is_interior = ~(is_first | np.roll(is_first, -1))
    return (texts.values == ord(" ")) & visible_before & visible_after & is_interior


def _punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    return ((data == ord(".")) | (data == ord(","))) & np.roll(is_letter, 1)
