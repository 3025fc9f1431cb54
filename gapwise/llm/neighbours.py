"""Approximate maximum inner product search with a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranked list of its nearest pivots, and is added to each pivot's
posting list (inverted file) with that rank. A query reads the posting lists of its nearest pivots,
ranks the candidates by Spearman's footrule, and reranks the closest by exact inner product. The
fraction to rerank is calibrated on the data against a brute-force search.

The index is hash-partitioned into segments by id, so duplicate vectors cannot cause task skew.
Every query block is searched against every segment.

Null vectors, zero vectors, vectors with a null or non-finite component and rows with a null
``vec_id`` are ignored. Shorter vectors are zero-padded. For duplicate ids, the lexicographically
greatest vector is kept. Ties go to the smaller ``vec_id``, and a query never matches its own id.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, percentile, sequence, size

from gapwise.functions.draws import DEFAULT_SEED, seeded_hash
from gapwise.llm.arrays import sizes_to_bounds, from_list_array, to_list_array
from gapwise.plans.cluster import pin

SEGMENT_ROWS = 8192
QUERY_BLOCK_ROWS = 8192

_SEGMENTS_SCHEMA = (
    "segment int, ids array<bigint>, vectors array<double>,"
    " file_sizes array<int>, members array<int>, ranks array<smallint>"
)
_RESULTS_SCHEMA = "query_id bigint, vec_id bigint, score double, closer_share double"
# Number of vectors whose distances to all pivots are held in memory at once.
_RANK_BATCH_SIZE = 1024


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-length pivots and a materialized table of each segment's vectors and posting lists."""

    pivots: np.ndarray
    depth: int
    segments: DataFrame
    n_segments: int


def build_index(
    vectors: DataFrame,
    n_pivots: int = 1024,
    depth: int = 64,
    segment_rows: int = SEGMENT_ROWS,
    seed: int = DEFAULT_SEED,
) -> PermutationIndex:
    """Index each ``embedding`` under its ``depth`` nearest pivots by cosine similarity.

    The pivots are the first ``n_pivots`` distinct vectors in a seeded sample of twice that size.
    """
    if not 1 <= depth <= n_pivots <= 2**14:
        raise ValueError(
            "the depth must be at least 1, and at most the up to 16,384 pivots"
        )
    rows = _filter_valid_vectors(vectors)
    n_rows, n_dims = rows.agg(count("*"), F.max(size("embedding"))).first()
    sampled_rows = rows.orderBy(
        expr(seeded_hash(seed, "pivot", "embedding", "vec_id"))
    ).limit(2 * n_pivots)
    sample = _l2_normalize(_to_matrix(sampled_rows.toArrow()["embedding"], n_dims or 1))
    pivots = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])[:n_pivots]]
    n_segments = max(math.ceil(n_rows / segment_rows), 1)
    by_segment = rows.withColumn("segment", _hash_bucket(n_segments)).groupBy("segment")
    segments = by_segment.applyInArrow(
        lambda table: _build_inverted_files(pivots, depth, table), _SEGMENTS_SCHEMA
    )
    return PermutationIndex(pivots, depth, pin(segments), n_segments)


def estimate_rerank_share(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.98,
    n_sampled: int = 200,
    seed: int = DEFAULT_SEED,
) -> float:
    """Estimate the fraction of each segment to rerank for sampled queries to reach ``recall``.

    Runs a brute-force search on the sample and records each true neighbour's position in the
    footrule ranking.
    """
    sample = (
        _filter_valid_vectors(queries)
        .orderBy(expr(seeded_hash(seed, "query", "vec_id")))
        .limit(n_sampled)
    )
    ground_truth = _search_index(index, sample, k, 1.0, QUERY_BLOCK_ROWS)
    return ground_truth.agg(percentile("closer_share", recall)).first()[0] or 0.0


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    rerank_share: float,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Each segment
    reranks a ``rerank_share`` fraction of its rows plus ``k`` more, including ties at the cutoff.
    A ``rerank_share`` of 1 gives an exact search.
    """
    return _search_index(index, queries, k, rerank_share, block_rows).drop(
        "closer_share"
    )


def _search_index(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    rerank_share: float,
    block_rows: int,
) -> DataFrame:
    if k < 1 or not 0 <= rerank_share <= 1:
        raise ValueError(
            "k must be at least 1, and the share to rerank between 0 and 1"
        )
    valid_queries = _filter_valid_vectors(queries)
    pivots = index.pivots
    depth = index.depth
    n_blocks = max(math.ceil(valid_queries.count() / block_rows), 1)
    segments = index.segments.withColumn("block", _explode_buckets(n_blocks))
    query_blocks = valid_queries.withColumn("block", _hash_bucket(n_blocks))
    query_blocks = query_blocks.withColumn(
        "segment", _explode_buckets(index.n_segments)
    )
    candidates = (
        segments.groupBy("segment", "block")
        .cogroup(query_blocks.groupBy("segment", "block"))
        .applyInArrow(
            lambda segment, block: _search_segment(
                pivots, depth, k, rerank_share, segment, block
            ),
            _RESULTS_SCHEMA,
        )
    )
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("query_id", rank, "* EXCEPT (query_id)").where(
        f"rank <= {k}"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "bigint(vec_id)", "cast(embedding AS array<double>) AS embedding"
    )
    is_finite = "forall(embedding, part -> abs(part) < double('inf'))"
    return rows.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, part -> part != 0)"
    )


def _hash_bucket(n_buckets: int) -> Column:
    return expr(f"int(pmod(xxhash64(vec_id), {n_buckets}))")


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def _to_matrix(column: pa.ChunkedArray, min_dims: int) -> np.ndarray:
    values, bounds = from_list_array(column)
    sizes = np.diff(bounds)
    matrix = np.zeros((len(sizes), sizes.max(initial=min_dims)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _deduplicate_by_id(rows: pa.Table, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the first ``n_dims`` components of their vectors."""
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows["embedding"], n_dims)
    order = np.lexsort((*-vectors.T[::-1], ids))
    first_indices = order[np.unique(ids[order], return_index=True)[1]]
    return ids[first_indices], vectors[first_indices, :n_dims]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, depth: int
) -> np.ndarray:
    batches = np.split(vectors, range(_RANK_BATCH_SIZE, len(vectors), _RANK_BATCH_SIZE))
    return np.vstack(
        [np.argsort(-batch @ pivots.T)[:, :depth].astype(np.int16) for batch in batches]
    )


def _build_inverted_files(pivots: np.ndarray, depth: int, rows: pa.Table) -> pa.Table:
    ids, vectors = _deduplicate_by_id(rows, pivots.shape[1])
    permutations = _find_nearest_pivots(vectors, pivots, depth)
    members, ranks = np.divmod(
        np.argsort(permutations, None, "stable"), permutations.shape[1]
    )
    arrays = {
        "ids": ids,
        "vectors": vectors.ravel(),
        "file_sizes": np.bincount(permutations.ravel(), minlength=len(pivots)).astype(
            np.int32
        ),
        "members": members.astype(np.int32),
        "ranks": ranks.astype(np.int16),
    }
    columns = {
        name: to_list_array(values, [0, len(values)]) for name, values in arrays.items()
    }
    return pa.table({"segment": rows["segment"][:1], **columns})


class _Segment:
    def __init__(self, row: pa.Table):
        arrays = (
            from_list_array(row[name])[0]
            for name in ("ids", "vectors", "members", "ranks")
        )
        self.ids, vectors, members, ranks = arrays
        self.vectors = vectors.reshape(len(self.ids), -1)
        split_offsets = sizes_to_bounds(from_list_array(row["file_sizes"])[0])[1:-1]
        self._members = np.split(members, split_offsets)
        self._ranks = np.split(ranks, split_offsets)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance to a query, minus the distance of disjoint lists.

        A pivot missing from a list is assigned rank ``len(permutation)``. Each pivot in both lists
        reduces the distance by twice the gap between that rank and the larger of its two ranks.
        """
        pivot_ids = permutation.tolist()
        members = np.concatenate([self._members[pivot] for pivot in pivot_ids])
        ranks = [self._ranks[pivot] for pivot in pivot_ids]
        query_ranks = np.repeat(
            np.arange(len(pivot_ids), dtype=np.int16), list(map(len, ranks))
        )
        rank_gaps = len(pivot_ids) - np.maximum(np.concatenate(ranks), query_ranks)
        return -2 * np.bincount(members, rank_gaps, len(self.ids))


def _search_segment(
    pivots: np.ndarray,
    depth: int,
    k: int,
    rerank_share: float,
    segment_table: pa.Table,
    query_table: pa.Table,
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0))]
    if len(segment_table) and len(query_table):
        segment, (query_ids, queries) = _Segment(segment_table), _deduplicate_by_id(
            query_table, pivots.shape[1]
        )
        n_rows = len(segment.ids)
        cutoff = min(math.ceil(rerank_share * n_rows) + k, n_rows - 1)
        # Probing twice the index depth improves the ranking without increasing the index size.
        permutations = _find_nearest_pivots(queries, pivots, 2 * depth)
        for query_id, query, permutation in zip(query_ids, queries, permutations):
            distances = segment.footrule(permutation)
            is_candidate = distances <= np.partition(distances, cutoff)[cutoff]
            candidates = np.flatnonzero(is_candidate & (segment.ids != query_id))
            # Sum row by row so identical vectors get identical scores regardless of position.
            scores = (segment.vectors[candidates] * query).sum(axis=1)
            top_k = np.argsort(-scores, kind="stable")[:k]
            n_closer = np.searchsorted(
                np.sort(distances[candidates]), distances[candidates[top_k]]
            )
            repeated_query_id = np.full(len(top_k), query_id)
            results.append(
                (
                    repeated_query_id,
                    segment.ids[candidates[top_k]],
                    scores[top_k],
                    n_closer / n_rows,
                )
            )
    columns = [np.concatenate(chunks) for chunks in zip(*results)]
    return pa.table(columns, ["query_id", "vec_id", "score", "closer_share"])
