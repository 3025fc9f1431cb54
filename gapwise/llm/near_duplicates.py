"""Group near-duplicate documents by banded min-max hashing (LSH), verified on full shingle sets.

Buckets are never capped or expanded into all pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with a single leader, the most central node that shares a bucket with it.
   This connects a near-duplicate group of any size with one comparison per node.
3. Buckets that still span several groups are searched exactly, in tiles of bounded size. The
   largest group is not compared with itself. Nodes with too many unique shingles to match are
   pruned first, which empties the buckets created by shared boilerplate.

Texts without words never match. Rows that share a ``doc_id`` are treated as one document, and
rows with a null ``doc_id`` are dropped. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    size,
    struct,
    to_json,
    xxhash64,
)

from gapwise.llm.arrays import from_list_array, mix64, row_sums, to_list_array
from gapwise.llm.components import connected_components
from gapwise.llm.layout import broadcast_if_small
from gapwise.llm.shingles import (
    SimilarityConfig,
    band_keys,
    shingle_sets,
    find_spanning_edges,
)
from gapwise.llm.words import iter_chunks
from gapwise.plans.cluster import Materializer, look_up, pin, workspace

# Approximate number of shingles per tile side. Each set counts as at least 1/1,000 of this.
TILE_SHINGLES = 400_000

_SET_KEY = ["n_shingles", "sum", "mixed_sum"]
_SKETCHES_SCHEMA = "doc_id bigint, n_shingles bigint, sum bigint, mixed_sum bigint, buckets array<bigint>"
_SHINGLE_SETS_SCHEMA = "node bigint, n_shingles bigint, shingles array<bigint>"


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return one row per document with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``doc_id`` in the connected component. That document is kept.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text").dropna(subset="doc_id")
    with workspace(docs.sparkSession) as materialize:
        sketches = materialize(
            texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCHES_SCHEMA)
        )
        distinct_sets = sketches.where("n_shingles > 0").groupBy(*_SET_KEY)
        nodes = materialize(
            distinct_sets.agg(
                F.min("doc_id").alias("node"), first("buckets").alias("buckets")
            )
        )
        edges = _find_similarity_edges(
            texts, nodes, similarity, tile_shingles, materialize
        )
        roots = nodes.drop("buckets").join(
            connected_components(edges, materialize), "node", "left"
        )
        groups = (
            look_up(sketches.drop("buckets"), roots, _SET_KEY, "left")
            .withColumn("root", coalesce("root", "node", "doc_id"))
            .groupBy("doc_id")
            .agg(
                F.max("n_shingles").alias("n_shingles"),
                F.min("root").alias("component_id"),
            )
        )
        return pin(groups.withColumn("kept", col("doc_id") == col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row for the smallest ``doc_id`` in each group, preserving all columns."""
    valid_docs = docs.dropna(subset="doc_id")
    duplicate_ids = (
        find_near_duplicate_groups(valid_docs, similarity)
        .where("NOT kept")
        .select("doc_id")
    )
    deduplicated = valid_docs.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    if not valid_docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        deduplicated = _deduplicate_by_id(deduplicated)
    return deduplicated.to(docs.schema)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64(to_json("row")))
    )
    return rows.withColumn("place", row_number).where("place = 1").select("row.*")


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingles, bounds = shingle_sets(chunk["text"], similarity.shingle_words)
        buckets = band_keys(shingles, bounds, similarity).ravel().view(np.int64)
        columns = {
            "doc_id": chunk["doc_id"],
            "n_shingles": np.diff(bounds),
            "sum": row_sums(shingles.view(np.int64), bounds),
            "mixed_sum": row_sums(mix64(shingles).view(np.int64), bounds),
            "buckets": to_list_array(
                buckets, np.arange(len(bounds)) * similarity.bands
            ),
        }
        yield pa.record_batch(columns)


def _compute_shingle_batches(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingles, bounds = shingle_sets(chunk["text"], width)
        columns = (
            chunk["doc_id"],
            np.diff(bounds),
            to_list_array(shingles.view(np.int64), bounds),
        )
        yield pa.record_batch(list(columns), ["node", "n_shingles", "shingles"])


def _find_similarity_edges(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
    materialize: Materializer,
) -> DataFrame:
    """Return verified edges that transitively connect all similar nodes sharing a bucket."""
    members = _assign_bucket_leaders(nodes, materialize)
    node_leaders = materialize(
        members.groupBy("node").agg(F.max("leader")["node"].alias("leader"))
    )
    candidate_ids = broadcast_if_small(node_leaders.selectExpr("node AS doc_id"))
    candidate_texts = texts.join(candidate_ids, "doc_id", "left_semi")
    sets = materialize(
        candidate_texts.mapInArrow(
            partial(_compute_shingle_batches, similarity.shingle_words),
            _SHINGLE_SETS_SCHEMA,
        ).distinct()
    )
    leader_edges = materialize(
        _verify_candidate_pairs(node_leaders.where("node != leader"), sets, similarity)
    )
    node_sizes = _find_unresolved_nodes(members, leader_edges).join(
        sets.select("node", "n_shingles"), "node"
    )
    weight = greatest(col("n_shingles") / tile_shingles, lit(0.001))
    unresolved = materialize(node_sizes.withColumn("weight", weight))
    tiles = _build_tiles(
        materialize(_prune_candidates(unresolved, sets, similarity, materialize)), sets
    )
    tile_edges = tiles.applyInArrow(
        lambda tile: _search_tile(similarity, tile), "node bigint, leader bigint"
    )
    return leader_edges.unionByName(tile_edges)


def _assign_bucket_leaders(nodes: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the members of all multi-node buckets, each with its bucket's leader.

    The leader is the most central node, measured by the total size of its buckets. This favours
    an original document over its edited copies.
    """
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().where("count > 1")
    members = materialize(look_up(entries, shared_buckets, ["bucket"]))
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("typical")
    scored_members = members.select(
        "bucket", struct(centrality, "node").alias("standing")
    )
    leaders = scored_members.groupBy("bucket").agg(F.max("standing").alias("leader"))
    return materialize(look_up(members.drop("count"), leaders, ["bucket"]))


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    leader_sets = sets.join(
        pairs.selectExpr("leader AS node").distinct(), "node", "left_semi"
    )
    leader_lookup = leader_sets.toDF("leader", "n_theirs", "theirs")
    paired_sets = look_up(pairs.join(sets, "node"), leader_lookup, ["leader"])
    intersection_size = size(array_intersect("shingles", "theirs")).cast("bigint")
    is_similar = similarity.is_met(
        intersection_size, col("n_shingles"), col("n_theirs")
    )
    return paired_sets.where(is_similar).select("node", "leader")


def _find_unresolved_nodes(members: DataFrame, leader_edges: DataFrame) -> DataFrame:
    """Return the nodes in buckets that span several labels.

    Buckets with the same leader form one candidate group, identified by ``crowd``.
    """
    labelled = (
        members.selectExpr("bucket", "node", "leader.node AS crowd")
        .join(leader_edges, "node", "left")
        .selectExpr("bucket", "crowd", "node", "coalesce(leader, node) AS label")
    )
    bucket_flags = labelled.groupBy("bucket").agg(
        expr("min(label) < max(label)").alias("mixed")
    )
    unresolved = look_up(labelled, bucket_flags.where("mixed"), ["bucket"])
    return unresolved.select("crowd", "node", "label").distinct()


def _prune_candidates(
    unresolved: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Drop nodes from large candidate groups if they share too few shingles to match a member."""
    group_stats = unresolved.groupBy("crowd").agg(
        F.sum("weight").alias("tiles"), F.min("n_shingles").alias("smallest")
    )
    large_group_nodes = materialize(
        look_up(unresolved, group_stats.where("tiles > 1"), ["crowd"])
    )
    if large_group_nodes.isEmpty():
        return unresolved
    unique_shingle_counts = (
        sets.join(large_group_nodes, "node", "left_semi")
        .select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("last"))
        .where("node = last")
        .groupBy("node")
        .count()
    )
    # Upper bound on similarity: the best possible match has all of the node's shared shingles
    # and as few others as the group's minimum set size allows.
    n_shared = col("n_shingles") - col("count")
    can_match = similarity.is_met(
        n_shared, col("n_shingles"), greatest(n_shared, "smallest")
    )
    unmatchable = large_group_nodes.join(unique_shingle_counts, "node").where(
        ~can_match
    )
    return unresolved.join(unmatchable, ["crowd", "node"], "left_anti")


def _build_tiles(unresolved: DataFrame, sets: DataFrame):
    """Hash-partition each candidate group and pair up partitions that may hold a missing edge.

    The largest label's partitions are numbered last and paired only with those of other labels.
    """
    label_weights = unresolved.groupBy("crowd", "label").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = label_weights.groupBy("crowd").agg(
        F.max(struct("weight", "label")).alias("largest"),
        F.sum("weight").alias("total"),
        count("*").alias("n_labels"),
    )
    partition_plans = group_stats.where("n_labels > 1").selectExpr(
        "crowd",
        "if(total > 1, largest.label, NULL) AS largest",
        "greatest(ceil(total - largest.weight), 1) AS n_small",
        "if(total > 1, ceil(largest.weight), 0) AS n_large",
    )
    partition_id = expr(
        "if(label = largest, n_small + pmod(xxhash64(node), n_large),"
        " pmod(xxhash64(node), n_small))"
    )
    paired_partitions = expr(
        "explode(sequence(0, n_small - 1 + if(part < n_small, n_large, 0)))"
    )
    return (
        look_up(unresolved.select("crowd", "node", "label"), partition_plans, ["crowd"])
        .withColumn("part", partition_id)
        .join(sets, "node")
        .select("crowd", "part", paired_partitions.alias("other"), "label", "shingles")
        .select("crowd", *_tile_key("part", "other"), "label", "shingles")
        .groupBy("crowd", "low", "high")
    )


def _tile_key(*partition_cols: str) -> tuple[Column, Column]:
    return least(*partition_cols).alias("low"), greatest(*partition_cols).alias("high")


def _search_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    edges = find_spanning_edges(
        *from_list_array(tile["shingles"]), tile["label"].to_numpy(), similarity
    )
    nodes, leaders = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"node": nodes, "leader": leaders})
