"""Pack pieces into sequences by shortest-pack-first histogram packing (Krell et al., 2021).

The plan is built from the length histogram alone, so its size depends on the sequence capacity
rather than the corpus size. It specifies how many sequences use each pattern of lengths. Each
piece is then assigned a slot by its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from gapwise.llm.layout import with_offsets
from gapwise.llm.tokens import ID_TYPE
from gapwise.plans.cluster import pin

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "n_ranks",
    "repeats",
    "first_sequence",
    "first_offset",
]


class PackingPattern(NamedTuple):
    """The layout of ``n_packs`` sequences of ``filled`` tokens each, as (length, repeats) runs."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    n_packs: int


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign pieces in descending length order to the shortest packs, if they fit.

    Pieces that fit no existing pack start new packs, with as many per pack as capacity allows.
    Each length adds at most two patterns.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    patterns: list[PackingPattern] = []

    def push_pattern(
        base: PackingPattern, length: int, repeats: int, n_packs: int
    ) -> None:
        if repeats and n_packs:
            runs, prev_repeats = (
                (base.runs[:-1], base.runs[-1][1])
                if _ends_with_length(base, length)
                else (base.runs, 0)
            )
            runs = (*runs, (length, prev_repeats + repeats))
            heapq.heappush(
                patterns, PackingPattern(base.filled + length * repeats, runs, n_packs)
            )

    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and patterns and patterns[0].filled + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(n_remaining, shortest.n_packs)
            push_pattern(shortest, length, 1, n_assigned)
            if n_assigned < shortest.n_packs:
                heapq.heappush(
                    patterns, shortest._replace(n_packs=shortest.n_packs - n_assigned)
                )
            n_remaining -= n_assigned
        n_full, remainder = divmod(n_remaining, capacity // length)
        push_pattern(PackingPattern(0, (), 0), length, capacity // length, n_full)
        push_pattern(PackingPattern(0, (), 0), length, remainder, 1)
    return sorted(patterns, reverse=True)


def pack_pieces(
    pieces: DataFrame, capacity: int, key: Sequence[str] = ("doc_id", "start")
) -> DataFrame:
    """Assign each row of ``length`` tokens a ``sequence_id`` and an ``offset`` in that sequence.

    Both are zero-based, leave no gaps and overwrite existing columns of the same name. Pieces of
    equal length are ranked by a hash of the ``key`` columns, which may contain nulls. Duplicate
    rows get separate slots, and empty input produces no sequences.
    """
    key_hash = xxhash64(*key).alias("draw")
    materialized = pin(pieces.select(struct("*").alias("row"), "length", key_hash))
    histogram = dict(materialized.groupBy("length").count().take(capacity + 1))
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(shortest_pack_first(histogram, capacity))
    )
    ranked = with_offsets(materialized, "rank", "length", col("draw"), lit(1))
    relative_rank = col("rank") - col("first_rank")
    # The slot table is small enough to broadcast: at most 2 * capacity patterns, each with fewer
    # than sqrt(2 * capacity) distinct lengths.
    assigned = ranked.join(broadcast(slots), "length").where(
        relative_rank.between(0, col("n_ranks") - 1)
    )
    row = (
        col("row")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV repeats")
        )
        .withField(
            "offset",
            col("first_offset") + relative_rank % col("repeats") * col("length"),
        )
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return each sequence's ``ids``, ``n_tokens`` and per-piece ``doc_ids`` and ``offsets``.

    ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    n_bytes = (
        expr(f"int(if(bit_count(n_tokens) = 1, n_tokens, {capacity}))")
        * ID_TYPE.itemsize
    )
    return sequences.select(
        "sequence_id",
        rpad(ids, n_bytes, lit(np.array(pad_id, ID_TYPE).tobytes())).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _ends_with_length(pattern: PackingPattern, length: int) -> bool:
    return bool(pattern.runs) and pattern.runs[-1][0] == length


def _build_slot_table(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Build a lookup table mapping each length's rank ranges to the pattern runs they fill."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for _, runs, n_packs in patterns:
        offset = 0
        for length, repeats in runs:
            rank_range = next_rank[length], n_packs * repeats
            slots.append((length, *rank_range, repeats, first_sequence, offset))
            next_rank[length] += n_packs * repeats
            offset += length * repeats
        first_sequence += n_packs
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), _SLOT_COLUMNS)
