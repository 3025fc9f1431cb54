"""Score texts with an n-gram model backed by a log-frequency Bloom filter.

All training n-grams are counted, with no pruning. The filter is sharded and each shard is sized to
its contents, so the false-positive rate is independent of corpus size. Small models are broadcast,
so scoring needs no shuffle. For larger models, the lookup keys are shuffled to the model's shards
instead. Both strategies produce the same scores.

Tokens are ASCII case-folded words followed by one end token. An empty or null text has only the
end token. Rows are counted and scored independently, so duplicates are not removed and a null
``doc_id`` is passed through. A model trained on an empty corpus gives every token probability 1.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from gapwise.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    from_list_array,
    mix64,
    concat_ranges,
    row_sums,
    find_run_bounds,
    assign_shards,
    to_list_array,
)
from gapwise.llm.bloom import LogFrequencyCode
from gapwise.llm.layout import group_by_shard, choose_shard_count
from gapwise.llm.words import CHUNK_BYTES, Words, iter_chunks, total_text_bytes
from gapwise.plans.cluster import pin, workspace

MAX_BROADCAST_BYTES = 192 << 20
# Approximate text size per shard for a single n-gram order, giving at most a million n-grams.
SHARD_TEXT_BYTES = 8 << 20
SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

_SHARDS_SCHEMA = "shard int, bits binary, words binary, word_counts binary, n_words bigint, total bigint"
_LOOKUP_RESULTS_SCHEMA = (
    "block int, shard int, levels array<smallint>, exact array<bigint>"
)
_MAX_BUFFERED_COUNTS = 2_000_000
# The lowest bit of a key is set for unigrams and clear for higher-order n-grams.
_UNIGRAM_FLAG = np.uint64(1)
_END_TOKEN = _UNIGRAM_FLAG


@dataclass(frozen=True)
class Smoothing:
    """Parameters for converting n-gram counts to smoothed probabilities.

    A token's probability given context ``h`` is ``(c(h w) + prior * p) / (c(h) + prior)``, where
    ``p`` is its probability given the next shorter context. Unigrams use add-one smoothing.
    """

    order: int
    prior: float
    code: LogFrequencyCode
    n_tokens: int
    n_distinct: int


@dataclass(frozen=True)
class NgramModel:
    """A materialized model with one row per shard: its Bloom filter and exact unigram counts."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    smoothing: Smoothing


def train_model(
    docs: DataFrame,
    order: int = 2,
    prior: float = 1000.0,
    code: LogFrequencyCode = LogFrequencyCode(),
) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens in the ``text`` column of ``docs``.

    Counts are pre-aggregated per chunk before the shuffle to avoid skew: an n-gram contributes
    at most one entry per chunk, regardless of its frequency.
    """
    if order < 1 or prior <= 0:
        raise ValueError("the order and the prior must be positive")
    spark = docs.sparkSession
    texts = docs.select("text")
    n_shards = choose_shard_count(
        spark, order * total_text_bytes(texts), SHARD_TEXT_BYTES
    )
    counts = texts.mapInArrow(
        partial(_count, order, n_shards),
        "shard int, keys array<bigint>, counts array<int>",
    )

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _build_shard_row(code, key[0], *_aggregate_counts(batches))

    with workspace(spark):
        shards = pin(counts.groupBy("shard").applyInArrow(build_shard, _SHARDS_SCHEMA))
    totals = shards.agg(F.sum("total"), F.sum("n_words"), F.sum(length("bits"))).first()
    n_tokens, n_distinct, filter_bytes = (total or 0 for total in totals)
    smoothing = Smoothing(order, prior, code, n_tokens, n_distinct)
    return NgramModel(shards, n_shards, filter_bytes + 16 * n_distinct, smoothing)


def score_texts(
    docs: DataFrame, model: NgramModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Compute each row's ``score``, the log10 probability of its full text.

    ``base_score`` is the log10 probability under exact unigram counts with add-one smoothing, and
    ``n_known`` is the number of in-vocabulary tokens.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    if model.n_bytes > max_broadcast_bytes:
        return _score_by_shuffle(texts, model)
    # Broadcast plain arrays only, since this package may not be importable on the executors.
    broadcast_arrays = docs.sparkSession.sparkContext.broadcast(vars(_gather(model)))
    smoothing = model.smoothing

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            ngrams = _Ngrams(chunk["text"], smoothing.order)
            keys, inverse = np.unique(ngrams.keys, return_inverse=True)
            levels, exact_counts = _ShardCounts(**broadcast_arrays.value).look_up(
                smoothing.code, keys
            )
            yield _compute_scores(
                smoothing,
                chunk["doc_id"],
                ngrams,
                levels[inverse],
                exact_counts[inverse[0]],
            )

    return texts.mapInArrow(score_batches, SCORES_SCHEMA)


class _Ngrams:
    """Hashed n-grams for a batch of texts, each prefixed with an end token as initial context.

    ``keys[n, i]`` is the hash of the ``n + 1`` tokens ending at index ``i``.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = Words(texts, fold=True)
        self.n_tokens = words.counts + 1
        self.bounds = sizes_to_bounds(words.counts + 2)
        self.positions = concat_ranges(np.zeros_like(words.counts), words.counts + 2)
        self.keys = np.full((order, self.bounds[-1]), _END_TOKEN)
        self.keys[0, concat_ranges(self.bounds[:-1] + 1, words.counts)] = (
            words.hashes | _UNIGRAM_FLAG
        )
        for n in range(1, order):
            self.keys[n, 1:] = (
                mix64(self.keys[n - 1, :-1] * GOLDEN_GAMMA + self.keys[0, 1:])
                & ~_UNIGRAM_FLAG
            )

    def within_text(self, n: int) -> np.ndarray:
        """Return a mask of ``keys[n]`` that excludes padding and n-grams spanning texts."""
        return self.positions >= max(n, 1)


@dataclass(frozen=True)
class _ShardCounts:
    """Concatenated Bloom filters, sorted unigram hashes and their counts for consecutive shards."""

    filters: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray

    @classmethod
    def of_shard(cls, bits: bytes = b"", words: bytes = b"", word_counts: bytes = b""):
        arrays = np.frombuffer(words, "<u8"), np.frombuffer(word_counts, "<i8")
        return cls(np.frombuffer(bits, np.uint8), sizes_to_bounds([len(bits)]), *arrays)

    def look_up(
        self, code: LogFrequencyCode, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's quantised level and, for unigrams, its exact count."""
        shards = assign_shards(keys, len(self.bounds) - 1)
        starts = self.bounds[shards]
        ends = self.bounds[shards + 1]
        levels = np.zeros(len(keys), np.int16)
        exact_counts = np.zeros(len(keys), np.int64)
        non_empty = np.flatnonzero(ends > starts)
        levels[non_empty] = code.read(
            self.filters, starts[non_empty], ends[non_empty], keys[non_empty]
        )
        if len(self.words):
            unigram_idx = np.flatnonzero(keys & _UNIGRAM_FLAG)
            vocab_idx = np.searchsorted(self.words[:-1], keys[unigram_idx])
            exact_counts[unigram_idx] = self.word_counts[vocab_idx] * (
                self.words[vocab_idx] == keys[unigram_idx]
            )
        return levels, exact_counts


def _count(
    order: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        ngrams = _Ngrams(chunk["text"], order)
        valid_keys = np.concatenate(
            [ngrams.keys[n, ngrams.within_text(n)] for n in range(order)]
        )
        keys, counts = np.unique(valid_keys, return_counts=True)
        shards = assign_shards(keys, n_shards)
        yield group_by_shard(
            shards, keys=keys.view(np.int64), counts=counts.astype(np.int32)
        )


def _aggregate_counts(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's sorted keys and total counts, merging incrementally to limit memory use."""
    partial_counts, n_buffered = [], 0
    for batch in batches:
        partial_counts.append(
            (
                from_list_array(batch["keys"])[0].view(np.uint64),
                from_list_array(batch["counts"])[0],
            )
        )
        n_buffered += len(partial_counts[-1][0])
        if n_buffered > _MAX_BUFFERED_COUNTS:
            partial_counts = [_merge_counts(partial_counts)]
            n_buffered = 0
    return _merge_counts(partial_counts)


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys)
    run_bounds = find_run_bounds(keys[order])
    return keys[order[run_bounds[:-1]]], row_sums(counts[order], run_bounds)


def _build_shard_row(
    code: LogFrequencyCode, shard_id: pa.Scalar, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    unigram_idx = np.flatnonzero(keys & _UNIGRAM_FLAG)
    columns = {
        "shard": [shard_id],
        "bits": [code.write(keys, counts).tobytes()],
        "words": [keys[unigram_idx].astype("<u8").tobytes()],
        "word_counts": [counts[unigram_idx].astype("<i8").tobytes()],
        "n_words": [len(unigram_idx)],
        "total": [int(counts[unigram_idx].sum())],
    }
    return pa.record_batch(columns)


def _gather(model: NgramModel) -> _ShardCounts:
    """Collect a size-checked model to the driver, copying one shard at a time to limit memory."""
    sizes = np.zeros((model.n_shards, 2), np.int64)
    for shard, *size in model.shards.select(
        "shard", length("bits"), "n_words"
    ).collect():
        sizes[shard] = size
    bounds = sizes_to_bounds(sizes[:, 0])
    word_bounds = sizes_to_bounds(sizes[:, 1])
    filters = np.empty(bounds[-1], np.uint8)
    words = np.empty(word_bounds[-1], np.uint64)
    counts = np.empty(
        len(words), np.uint32 if model.smoothing.n_tokens < 2**32 else np.int64
    )
    shards = model.shards.select("shard", "bits", "words", "word_counts")
    for shard, *buffers in shards.toLocalIterator(prefetchPartitions=True):
        shard_counts = _ShardCounts.of_shard(*buffers)
        word_slice = slice(*word_bounds[shard : shard + 2])
        filters[bounds[shard] : bounds[shard + 1]] = shard_counts.filters
        words[word_slice], counts[word_slice] = (
            shard_counts.words,
            shard_counts.word_counts,
        )
    return _ShardCounts(filters, bounds, words, counts)


def _compute_scores(
    smoothing: Smoothing,
    doc_ids: pa.Array,
    ngrams: _Ngrams,
    levels: np.ndarray,
    exact_counts: np.ndarray,
) -> pa.RecordBatch:
    counts = np.minimum(smoothing.code.typical_counts(levels), smoothing.n_tokens)
    denominator = smoothing.n_tokens + smoothing.n_distinct + 1
    probs = (counts[0] + 1) / denominator
    for n in range(1, smoothing.order):
        context_counts = np.roll(counts[n - 1], 1) * ngrams.within_text(n)
        # Cap each n-gram's count at those of its prefix and suffix to correct many false positives.
        counts[n] = np.minimum.reduce([counts[n], counts[n - 1], context_counts])
        probs = (counts[n] + smoothing.prior * probs) / (
            context_counts + smoothing.prior
        )
    token_mask = ngrams.within_text(0)
    columns = {
        "doc_id": doc_ids,
        "n_tokens": ngrams.n_tokens,
        "n_known": row_sums((exact_counts > 0) & token_mask, ngrams.bounds),
        "base_score": row_sums(
            np.log10((exact_counts + 1) / denominator) * token_mask,
            ngrams.bounds,
            np.float64,
        ),
        "score": row_sums(np.log10(probs) * token_mask, ngrams.bounds, np.float64),
    }
    return pa.record_batch(columns)


def _score_by_shuffle(texts: DataFrame, model: NgramModel) -> DataFrame:
    """Score texts by shuffling each block's distinct n-grams to their shards for lookup."""
    smoothing = model.smoothing
    n_shards = model.n_shards
    n_blocks = choose_shard_count(
        texts.sparkSession, total_text_bytes(texts), CHUNK_BYTES
    )
    # Row ids spread even duplicate rows across blocks, but are nondeterministic, so materialize.
    block_id = pmod(xxhash64(monotonically_increasing_id()), lit(n_blocks)).cast("int")
    blocks = pin(texts.withColumn("block", block_id))

    def build_lookup_requests(rows: pa.Table) -> pa.Table:
        keys = np.unique(
            _Ngrams(rows["text"], smoothing.order).keys, return_counts=True
        )[0]
        requests = pa.table(
            group_by_shard(assign_shards(keys, n_shards), keys=keys.view(np.int64))
        )
        return requests.append_column(
            "block", pa.repeat(rows["block"][0], len(requests))
        )

    def score_block(rows: pa.Table, results: pa.Table) -> pa.Table:
        ngrams = _Ngrams(rows["text"], smoothing.order)
        results = results.sort_by("shard")
        inverse = np.unique(ngrams.keys, return_inverse=True)[1]
        levels = from_list_array(results["levels"])[0]
        exact_counts = from_list_array(results["exact"])[0]
        doc_ids = rows["doc_id"].combine_chunks()
        return pa.table(
            _compute_scores(
                smoothing, doc_ids, ngrams, levels[inverse], exact_counts[inverse[0]]
            )
        )

    requests = blocks.groupBy("block").applyInArrow(
        build_lookup_requests, "shard int, keys array<bigint>, block int"
    )
    results = (
        model.shards.select("shard", "bits", "words", "word_counts")
        .unionByName(requests, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", asc_nulls_first("block"))
        .mapInArrow(partial(_lookup_counts, smoothing.code), _LOOKUP_RESULTS_SCHEMA)
    )
    return (
        blocks.groupBy("block")
        .cogroup(results.groupBy("block"))
        .applyInArrow(score_block, SCORES_SCHEMA)
    )


def _lookup_counts(
    code: LogFrequencyCode, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up counts batch by batch. Each shard's filter row must precede its lookup requests."""
    shard, counts = None, None
    for batch in batches:
        run_bounds = find_run_bounds(batch["shard"].to_numpy())
        for rows in map(batch.slice, run_bounds[:-1], np.diff(run_bounds)):
            if rows["shard"][0].as_py() != shard:
                shard = rows["shard"][0].as_py()
                buffers = (
                    rows[name][0].as_py() or b""
                    for name in ("bits", "words", "word_counts")
                )
                counts = _ShardCounts.of_shard(*buffers)
            requests = rows.select(["block", "shard", "keys"]).drop_null()
            keys, bounds = from_list_array(requests["keys"])
            levels, exact_counts = counts.look_up(code, keys.view(np.uint64))
            results = {
                "levels": to_list_array(levels, bounds),
                "exact": to_list_array(exact_counts, bounds),
            }
            yield pa.record_batch(
                {"block": requests["block"], "shard": requests["shard"], **results}
            )
