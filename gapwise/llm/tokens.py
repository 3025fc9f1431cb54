"""Turn texts into token ids, cut into pieces that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from gapwise.llm.arrays import sizes_to_bounds, concat_ranges, row_sums
from gapwise.llm.words import Words, iter_chunks, total_text_bytes

ID_TYPE = np.dtype("<u4")
PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
# The more text a task gets, the more of its words it has met before.
_TASK_TEXT_BYTES = 256 << 20
# A task forgets the words that it has encoded once their ids take this much.
_MAX_CACHE_BYTES = 48 << 20
# The library's result takes a kilobyte even for one word, so only so many are held at a time.
_ENCODE_BATCH_SIZE = 256


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Encode each whole text, append ``end_id``, and cut after every ``max_length`` ids.

    ``vocabulary`` is a file of the ``tokenizers`` library, which only the submitting machine needs.
    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text is one piece with
    just the end id, and a special token that a text spells out gets its own id. Each row is
    encoded by itself, also if it is repeated or has no ``doc_id``.

    Set ``by_word`` for a tokenizer that drops white space. Each task then encodes a word only the
    first time that it meets it, which gives the same ids several times faster.
    """
    if max_length < 1:
        raise ValueError("a piece must hold at least one id")
    definition = Path(vocabulary).read_text(encoding="utf-8")
    if by_word and not _ignores_whitespace(_load_tokenizer(definition)):
        raise ValueError(
            f"{vocabulary} encodes white space, so it cannot work word by word"
        )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_chunks(batches):
            encoder = encoder or (_CachingWordEncoder if by_word else _TextEncoder)(
                _load_tokenizer(definition)
            )
            ids, counts = encoder.encode(chunk["text"])
            ended = np.insert(ids, np.cumsum(counts), end_id)
            yield _split_into_pieces(chunk["doc_id"], ended, counts + 1, max_length)

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    if by_word:
        cores = docs.sparkSession.sparkContext.defaultParallelism
        texts = texts.coalesce(
            max(1 + total_text_bytes(texts) // _TASK_TEXT_BYTES, cores)
        )
    return texts.mapInArrow(encode, PIECES_SCHEMA)


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        return _encode(self._tokenizer, texts.fill_null("").to_pylist())


class _CachingWordEncoder:
    """Keeps the ids of the words seen so far, found through their sorted hashes."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        if len(self._ids) > _MAX_CACHE_BYTES:
            self._forget()
        words = Words(texts)
        hashes, kinds = np.unique(words.hashes, return_inverse=True)
        examples = np.empty(len(hashes), np.int64)
        examples[kinds] = np.arange(len(words))
        places = np.searchsorted(self._hashes, hashes)
        is_new = np.searchsorted(self._hashes, hashes, side="right") == places
        self._learn(places[is_new], hashes[is_new], words.spelled(examples[is_new]))
        entries = places + np.cumsum(is_new) - is_new
        starts = self._starts[entries][kinds]
        sizes = self._sizes[entries][kinds]
        ids = np.frombuffer(self._ids, ID_TYPE)[concat_ranges(starts, sizes)]
        return ids, row_sums(sizes, words.bounds)

    def _learn(
        self, places: np.ndarray, hashes: np.ndarray, spellings: list[str]
    ) -> None:
        ids, sizes = _encode(self._tokenizer, spellings)
        self._hashes = np.insert(self._hashes, places, hashes)
        starts = len(self._ids) // ID_TYPE.itemsize + sizes_to_bounds(sizes)[:-1]
        self._starts = np.insert(self._starts, places, starts)
        self._sizes = np.insert(self._sizes, places, sizes)
        self._ids += ids.tobytes()

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), bytearray()
        self._starts = self._sizes = np.empty(0, np.int32)


def _load_tokenizer(definition: str) -> Tokenizer:
    # A task has one core, and the library would start a thread for each core of the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    ids, sizes = [], []
    for some in batched(texts, _ENCODE_BATCH_SIZE):
        for found in tokenizer.encode_batch_fast(some, add_special_tokens=False):
            ids += found.ids
            sizes.append(len(found))
    return np.array(ids, ID_TYPE), np.array(sizes, np.int64)


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    probe = " It's  a test ,\tof 12 3\r\nwords . \n"
    return np.array_equal(
        _encode(tokenizer, [probe])[0], _encode(tokenizer, probe.split())[0]
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-counts // max_length)
    owners = np.repeat(np.arange(len(counts)), n_pieces)
    starts = concat_ranges(np.zeros_like(counts), n_pieces) * max_length
    lengths = np.minimum(counts[owners] - starts, max_length)
    offsets = (sizes_to_bounds(lengths) * ID_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    columns = {
        "doc_id": doc_ids.take(owners),
        "start": starts,
        "length": lengths,
        "doc_tokens": counts[owners],
        "ids": pa.Array.from_buffers(pa.binary(), len(owners), buffers),
    }
    return pa.record_batch(columns)
