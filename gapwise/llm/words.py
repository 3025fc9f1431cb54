"""Tokenize batches of text and hash the words directly in Arrow's UTF-8 buffer."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, regexp_count

from gapwise.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges, find_run_bounds

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Process text in chunks of roughly this size to bound memory usage per task.
CHUNK_BYTES = 2 << 20
# Longer words are rare, so they are hashed individually instead of in vectorized 8-byte steps.
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def word_count(text_column: str = "text") -> Column:
    """Count the whitespace-delimited words in each value of a text column."""
    return coalesce(regexp_count(text_column, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of ``text`` in bytes, which jobs use to choose a shard count."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of roughly ``size`` bytes of ``text``."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        for start, end in pairwise(
            find_run_bounds(np.cumsum(lengths, dtype=np.int64) // size)
        ):
            yield batch.slice(start, end - start)


class Words:
    """A tokenized batch of texts. The words of text ``i`` are ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are each word's byte offsets in ``data``, which concatenates the texts
    in order with a newline after each. ``fold`` enables ASCII lowercasing.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, fold: bool = False):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        _, offsets, data = (pc.ascii_lower(texts) if fold else texts).buffers()
        self.text_bounds = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(
            np.int64
        )
        self.data = np.frombuffer(data or b"", np.uint8, self.text_bounds[-1])
        self.in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        word_boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_blocks = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix64(first_blocks) + lengths.view(np.uint64) * GOLDEN_GAMMA
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            blocks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ blocks)
            pending = pending[remaining_bytes > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each n-gram of ``width`` words within a text."""
        start_indices = concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return start_indices, window_hashes(self.hashes, width)[start_indices]

    def spelled(self, word_indices: np.ndarray) -> list[str]:
        """Decode the words at the given indices to strings."""
        data = self.data.tobytes()
        spans = zip(
            self.starts[word_indices].tolist(), self.ends[word_indices].tolist()
        )
        return [data[start:end].decode(errors="replace") for start, end in spans]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash for each sliding window of ``width`` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)
