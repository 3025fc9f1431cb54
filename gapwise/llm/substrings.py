"""Substring deduplication: remove passages that occur in a document with a smaller ``doc_id``.

A word is removed if it lies in a window of ``window`` words that also occurs in such a document.
Every window contains a full block of ``(window + 1) // 2`` words aligned to a multiple of that
length within its document, so only these non-overlapping blocks need to be indexed:

1. Probe the block index with every block-length n-gram.
2. Expand both sides of each hit to the surrounding windows and compare those.
3. Merge matching windows into maximal repeated spans.

Hits are grouped by hash rather than compared pairwise. Duplicate hashes are resolved map-side
within each chunk of text, then again as they arrive at their shard. This keeps the work linear and
task memory bounded, regardless of how many documents share a passage. Windows are compared by
64-bit hash.

Texts that are null, empty or shorter than a window are left unchanged, as are repeats within one
document and rows with a null ``doc_id``. Rows that share a ``doc_id`` are treated as copies of one
document: they never match each other, and the same word positions are removed from each.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, sort_array, struct

from gapwise.llm.arrays import (
    sizes_to_bounds,
    interval_mask,
    from_list_array,
    mix64,
    row_sums,
    find_run_bounds,
    assign_shards,
    to_list_array,
)
from gapwise.llm.layout import group_by_shard, choose_shard_count
from gapwise.llm.words import Words, iter_chunks, total_text_bytes
from gapwise.plans.cluster import pin, workspace

WINDOW_WORDS = 13
# Target amount of text per shard, which yields roughly a million probes.
SHARD_TEXT_BYTES = 8 << 20
# Shards skewed by common passages are compacted each time this many new entries are buffered.
COMPACTION_THRESHOLD = 2_000_000

_POSITIONS_SCHEMA = "doc_id bigint, positions array<int>"
_REMOVAL_RESULT_SCHEMA = "struct<text: string, n_words: bigint, n_removed: bigint>"


class _Entries(NamedTuple):
    """Hashed word n-grams with their document ids and start positions."""

    keys: np.ndarray
    doc_ids: np.ndarray
    positions: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["_Entries"]) -> "_Entries":
        return cls(*map(np.concatenate, zip(*parts)))

    def pick(self, selection: np.ndarray) -> "_Entries":
        return _Entries(*(column[selection] for column in self))

    def recurring(self) -> "_Entries":
        """Return the entries with duplicate keys, ignoring the lowest bit, sorted by key."""
        order = np.argsort(self.keys)
        sorted_keys = self.keys[order] >> 1
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[1:] = sorted_keys[1:] == sorted_keys[:-1]
        is_duplicate[:-1] |= is_duplicate[1:]
        return self.pick(order[is_duplicate])

    def in_runs(self) -> tuple["_Entries", np.ndarray]:
        """Return the entries sorted by key, and the bounds of each run of equal keys."""
        sorted_entries = self.pick(np.argsort(self.keys))
        return sorted_entries, find_run_bounds(sorted_entries.keys)


class _MatchStrategy(NamedTuple):
    """Matching and compaction callbacks for a shard's key-sorted entries.

    ``matches`` returns a mask of matching entries once all input has been read. ``thin`` compacts
    the buffer after more than ``thin_after`` new entries, returning the matches that can be
    emitted early and the entries to retain for comparison with later input.
    """

    matches: Callable[[_Entries], np.ndarray]
    thin: Callable[[_Entries], tuple[_Entries, _Entries]]
    thin_after: int


def find_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    compaction_threshold: int = COMPACTION_THRESHOLD,
) -> DataFrame:
    """Return one row per document that has repeats, with its maximal ``spans`` in order.

    A span's ``start`` and ``end`` are zero-based word positions, with ``end`` exclusive.
    ``compaction_threshold`` bounds task memory and does not affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    block = (window + 1) // 2
    texts = docs.select(col("doc_id").cast("bigint"), "text").dropna()
    n_shards = choose_shard_count(spark, total_text_bytes(texts), SHARD_TEXT_BYTES)
    with workspace(spark) as materialize:
        probes = texts.mapInArrow(
            partial(_emit_probes, block, n_shards), _entries_schema("int")
        )
        hits = materialize(
            _find_match_positions(
                probes,
                _MatchStrategy(
                    _matches_indexed_block, _compact_probes, compaction_threshold
                ),
                n_shards,
            )
        )
        candidate_windows = texts.join(hits, "doc_id").mapInArrow(
            partial(_expand_hits_to_windows, block, window, n_shards),
            _entries_schema("bigint"),
        )
        window_strategy = _MatchStrategy(
            _occurs_in_earlier_document, _compact_windows, compaction_threshold
        )
        return pin(
            _merge_windows(
                _find_match_positions(candidate_windows, window_strategy, n_shards),
                window,
            )
        )


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove repeated passages from ``text``, preserving all rows and other columns.

    Whitespace in the remaining text is preserved. Adds ``n_words`` (counted before removal) and
    ``n_removed``, overwriting any existing columns with those names.
    """
    rows = docs.select(struct("*").alias("row"), "doc_id")
    joined = rows.join(find_repeated_spans(docs, window), "doc_id", "left")
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the result.
    removal_result = arrow_udf(
        _remove_spans, _REMOVAL_RESULT_SCHEMA
    ).asNondeterministic()("row.text", "spans.start", "spans.end")
    row = col("row")
    for name in ("text", "n_words", "n_removed"):
        row = row.withField(name, col(f"cut.{name}"))
    return (
        joined.select("row", removal_result.alias("cut"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _entries_schema(key_type: str) -> str:
    array_fields = (
        f"keys array<{key_type}>, doc_ids array<bigint>, positions array<int>"
    )
    return f"shard int, {array_fields}, settled boolean"


def _emit_probes(
    block: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each n-gram as a 31-bit fingerprint plus a low bit that flags indexed blocks.

    N-grams duplicated within a chunk are emitted directly as hits, and only one copy is probed.
    """
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        entries, run_bounds = _build_entries(
            chunk, words, *words.windows(block)
        ).in_runs()
        is_repeated = np.repeat(np.diff(run_bounds) > 1, np.diff(run_bounds))
        yield _serialize_matches(entries.pick(is_repeated), n_shards, np.int32)
        probes = entries.pick(run_bounds[:-1])
        is_block = row_sums(entries.positions % block == 0, run_bounds) > 0
        fingerprints = probes.keys.astype(np.int32) << 1 | is_block
        yield _serialize_entries(
            assign_shards(probes.keys, n_shards),
            probes._replace(keys=fingerprints),
            settled=False,
        )


def _matches_indexed_block(entries: _Entries) -> np.ndarray:
    run_bounds = find_run_bounds(entries.keys >> 1)
    return np.repeat(
        (row_sums(entries.keys & 1, run_bounds) > 0) & (np.diff(run_bounds) > 1),
        np.diff(run_bounds),
    )


def _compact_probes(entries: _Entries) -> tuple[_Entries, _Entries]:
    """Treat duplicate fingerprints as hits and retain the last entry for each fingerprint.

    Indexed blocks sort last, so one is retained whenever the fingerprint has any.
    """
    run_bounds = find_run_bounds(entries.keys >> 1)
    return entries.pick(
        np.repeat(np.diff(run_bounds) > 1, np.diff(run_bounds))
    ), entries.pick(run_bounds[1:] - 1)


def _expand_hits_to_windows(
    block: int, window: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the windows that contain a hit.

    For each hash in a chunk, only windows from the earliest document need further comparison.
    """
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        hits = _to_word_indices(words, chunk["positions"])
        start_mask = interval_mask(
            np.maximum(hits - (window - block), 0), hits + 1, len(words) + 1
        )
        starts, hashes = words.windows(window)
        contains_hit = start_mask[starts]
        entries = _build_entries(
            chunk, words, starts[contains_hit], hashes[contains_hit]
        ).in_runs()[0]
        matches, pending = _compact_windows(entries)
        yield _serialize_matches(matches, n_shards, np.int64)
        signed_entries = pending._replace(keys=pending.keys.view(np.int64))
        yield _serialize_entries(
            assign_shards(pending.keys, n_shards), signed_entries, settled=False
        )


def _occurs_in_earlier_document(entries: _Entries) -> np.ndarray:
    run_bounds = find_run_bounds(entries.keys)
    min_doc_ids = np.minimum.reduceat(entries.doc_ids, run_bounds[:-1])
    return entries.doc_ids > np.repeat(min_doc_ids, np.diff(run_bounds))


def _compact_windows(entries: _Entries) -> tuple[_Entries, _Entries]:
    """Split windows into confirmed repeats and pending ones from each key's earliest document."""
    is_repeat = _occurs_in_earlier_document(entries)
    return entries.pick(is_repeat), entries.pick(~is_repeat)


def _build_entries(
    chunk: pa.RecordBatch, words: Words, starts: np.ndarray, hashes: np.ndarray
) -> _Entries:
    row_indices = words.owners[starts]
    positions = (starts - words.bounds[row_indices]).astype(np.int32)
    return _Entries(hashes, chunk["doc_id"].to_numpy()[row_indices], positions)


def _to_word_indices(words: Words, positions: pa.Array) -> np.ndarray:
    """Convert per-text positions to chunk-wide word indices, clamped to the end of each text."""
    values, bounds = from_list_array(positions)
    row_indices = np.repeat(np.arange(len(positions)), np.diff(bounds))
    return words.bounds[row_indices] + np.minimum(values, words.counts[row_indices])


def _shard_by_document(entries: _Entries, n_shards: int) -> np.ndarray:
    """Assign shards by hashed document id to avoid skew from common passages."""
    return assign_shards(mix64(entries.doc_ids.view(np.uint64)), n_shards)


def _serialize_matches(
    entries: _Entries, n_shards: int, key_type: type
) -> pa.RecordBatch:
    """Serialize confirmed matches, zeroing the keys since they are no longer needed."""
    matches = entries._replace(keys=np.zeros(len(entries.keys), key_type))
    return _serialize_entries(
        _shard_by_document(entries, n_shards), matches, settled=True
    )


def _serialize_entries(
    shards: np.ndarray, entries: _Entries, settled: bool
) -> pa.RecordBatch:
    # Cluster entries by document within each shard so the repeated ids compress well.
    order = np.argsort(shards.astype(np.int64) << 32 | entries.doc_ids & 0xFFFFFFFF)
    batch = group_by_shard(shards[order], **entries.pick(order)._asdict())
    return batch.append_column("settled", pa.repeat(settled, len(batch)))


def _deserialize_entries(rows: pa.Table | pa.RecordBatch) -> _Entries:
    return _Entries(*(from_list_array(rows[name])[0] for name in _Entries._fields))


def _match_shard_entries(
    strategy: _MatchStrategy, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass through a shard's confirmed matches and find matches among its remaining entries."""
    buffered, n_new = [], 0
    for batch in batches:
        yield batch.filter(batch["settled"])
        buffered.append(_deserialize_entries(batch.filter(pc.invert(batch["settled"]))))
        n_new += len(buffered[-1].keys)
        if n_new > strategy.thin_after:
            matches, pending = strategy.thin(_Entries.joined(buffered).in_runs()[0])
            yield _serialize_matches(matches, n_shards, matches.keys.dtype).cast(
                batch.schema
            )
            buffered, n_new = [pending], 0
    candidates = _Entries.joined(buffered).recurring()
    matches = candidates.pick(strategy.matches(candidates))
    yield _serialize_matches(matches, n_shards, matches.keys.dtype).cast(batch.schema)


def _find_match_positions(
    entries: DataFrame, strategy: _MatchStrategy, n_shards: int
) -> DataFrame:
    """Collect each document's positions that are already confirmed or match within their shard."""

    def match_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _match_shard_entries(strategy, n_shards, batches)

    def group_by_document(table: pa.Table) -> pa.Table:
        matches = _deserialize_entries(table)
        matches, run_bounds = matches._replace(keys=matches.doc_ids).in_runs()
        doc_ids = matches.doc_ids[run_bounds[:-1]]
        positions = to_list_array(matches.positions, run_bounds)
        return pa.table({"doc_id": doc_ids, "positions": positions})

    matched_entries = entries.groupBy("shard").applyInArrow(match_shard, entries.schema)
    return matched_entries.groupBy("shard").applyInArrow(
        group_by_document, _POSITIONS_SCHEMA
    )


def _merge_windows(match_positions: DataFrame, window: int) -> DataFrame:
    """Merge overlapping or adjacent windows into spans."""
    first_starts_sql = (
        f"filter(firsts, (at, i) -> i = 0 OR at > get(firsts, i - 1) + {window})"
    )
    last_starts_sql = (
        f"filter(firsts, (at, i) -> coalesce(get(firsts, i + 1) > at + {window}, true))"
    )
    span_sql = f"(first, last) -> named_struct('start', first, 'end', last + {window})"
    sorted_positions = match_positions.select(
        "doc_id", sort_array("positions").alias("firsts")
    )
    return sorted_positions.selectExpr(
        "doc_id",
        f"zip_with({first_starts_sql}, {last_starts_sql}, {span_sql}) AS spans",
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    batch = pa.record_batch({"text": texts, "starts": starts, "ends": ends})
    return pa.concat_arrays(
        [_remove_chunk_spans(chunk) for chunk in iter_chunks([batch])]
    )


def _remove_chunk_spans(chunk: pa.RecordBatch) -> pa.StructArray:
    """Remove each span and its trailing whitespace, or leading whitespace if it ends the text."""
    words = Words(chunk["text"])
    starts = _to_word_indices(words, chunk["starts"])
    ends = _to_word_indices(words, chunk["ends"])
    starts, ends = starts[ends > starts], ends[ends > starts]
    row_indices = words.owners[starts]
    is_suffix = ends == words.bounds[row_indices + 1]
    has_previous_word = starts > words.bounds[row_indices]
    byte_starts = np.where(
        is_suffix & has_previous_word, words.ends[starts - 1], words.starts[starts]
    )
    byte_ends = np.where(
        is_suffix, words.ends[ends - 1], words.starts.take(ends, mode="clip")
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.text_bounds[1:] - 1] = False
    for start, end in zip(byte_starts.tolist(), byte_ends.tolist()):
        keep_mask[start:end] = False
    span_bounds = np.searchsorted(row_indices, np.arange(len(chunk) + 1))
    sizes = (
        np.diff(words.text_bounds) - 1 - row_sums(byte_ends - byte_starts, span_bounds)
    )
    buffers = pa.py_buffer(sizes_to_bounds(sizes).astype(np.int32)), pa.py_buffer(
        words.data[keep_mask]
    )
    deduplicated_texts = pa.StringArray.from_buffers(len(chunk), *buffers)
    columns = {
        "text": pc.if_else(chunk["text"].is_valid(), deduplicated_texts, None),
        "n_words": words.counts,
        "n_removed": row_sums(ends - starts, span_bounds),
    }
    return pa.record_batch(columns).to_struct_array()
