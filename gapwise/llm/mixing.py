"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order and split into blocks. The blocks of
the mix are allocated to sources by highest quotient, shard by shard, so every shard gets integer
quotas close to the weights. Each source fills its quotas from a seeded starting block, wrapping
around when it is oversampled. As a result, no block repeats before all have been sampled once,
each source is within about one block of its target, and at most two of its documents are split.

A null source is treated as a separate source. Texts without words are never sampled. Rows are
deduplicated on ``doc_id``, source and size, and rows with a null ``doc_id`` are dropped. The mix
is deterministic for the same documents and seed, regardless of partitioning.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    lit,
    regexp_extract_all,
    struct,
    when,
    zip_with,
)

from gapwise.functions.draws import DEFAULT_SEED, seeded_hash
from gapwise.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from gapwise.llm.layout import with_offsets
from gapwise.llm.words import WORD_PATTERN, word_count
from gapwise.plans.cluster import pin


@dataclass(frozen=True)
class MixSettings:
    """Settings for sampling a mix.

    The target size is ``scale`` times the corpus word count, and each word is sampled at most
    ``max_repeats`` times.
    """

    scale: float = 1.0
    max_repeats: int = 2
    block_words: int = 128
    shard_blocks: int = 16_384
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if (
            self.scale < 0
            or min(self.max_repeats, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "the scale must not be negative, and the counts must be at least 1"
            )


class CorpusInventory(NamedTuple):
    """Word counts per document (``size``) and per source (sorted by code point, nulls last)."""

    documents: DataFrame
    source_sizes: dict[str | None, int]


class MixPlan(NamedTuple):
    """The sampling plan for a mix, at each level of granularity.

    - ``sources``: ``party`` (the source index), ``source``, ``source_size`` and ``target``.
    - ``quotas``: the ``quota`` of blocks for each ``shard`` and ``party``.
    - ``blocks``: each ``block`` sampled from a ``party`` for a ``shard``, with its ``copy`` index.
    - ``pieces``: word ranges (``start`` to ``end``) by ``doc_id``, ``shard`` and ``copy``.
    """

    sources: DataFrame
    quotas: DataFrame
    blocks: DataFrame
    pieces: DataFrame


def build_inventory(docs: DataFrame, max_sources: int = 1_000_000) -> CorpusInventory:
    """Count the words in each document and source.

    Source totals are collected to the driver, so ``max_sources`` limits their number.
    """
    doc_sizes = docs.select("doc_id", "source", word_count().alias("size")).dropna(
        subset="doc_id"
    )
    documents = pin(doc_sizes.distinct())
    sizes = documents.groupBy("source").sum("size").take(max_sources + 1)
    if len(sizes) > max_sources:
        raise ValueError(
            f"there are over {max_sources} sources: group them or raise max_sources"
        )
    return CorpusInventory(
        documents, dict(sorted(sizes, key=lambda row: (row[0] is None, row[0])))
    )


def plan_mix(
    inventory: CorpusInventory,
    weights: Mapping[str | None, float],
    settings: MixSettings = MixSettings(),
) -> MixPlan:
    """Plan which word ranges to sample. Sources missing from ``weights`` are not sampled."""
    if any(not 0 <= weight < np.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    spark = inventory.documents.sparkSession
    names = list(inventory.source_sizes)
    sizes = np.array(list(inventory.source_sizes.values()), np.int64)
    shares = np.array([weights.get(name, 0) for name in names], float)
    targets = allocate_capped_shares(
        settings.scale * sizes.sum(), shares, settings.max_repeats * sizes
    )
    n_blocks = -(-sizes // settings.block_words)
    columns = {
        "party": np.arange(len(names)),
        "source": pa.array(names, pa.string()),
        "source_size": sizes,
        "target": targets,
        "n_blocks": n_blocks,
    }
    sources = broadcast(spark.createDataFrame(pa.table(columns)))
    # A source's last block may be partial, so convert its target using the mean block size.
    target_blocks = targets / np.maximum(sizes, 1) * n_blocks
    quotas = _allocate_quotas(
        spark, target_blocks, settings.max_repeats * n_blocks, settings.shard_blocks
    )
    first_block = (
        f"pmod({seeded_hash(settings.seed, 'first block', 'source')}, n_blocks)"
    )
    blocks = (
        quotas.selectExpr(
            "shard", "party", "explode(sequence(earlier, earlier + quota - 1)) seat"
        )
        .join(sources, "party")
        .selectExpr(
            "shard",
            "party",
            f"({first_block} + seat) % n_blocks block",
            "seat DIV n_blocks copy",
        )
    )
    word_ranges = _assign_words_to_blocks(inventory.documents, sources, settings)
    # Force a sort-merge join. Spark estimates the size of the exploded blocks from the few shard
    # rows they come from, and would otherwise broadcast them.
    pieces = blocks.hint("merge").join(word_ranges, ["party", "block"])
    return MixPlan(
        sources.drop("n_blocks"), quotas, blocks, pieces.drop("party", "block")
    )


def count_sampled_words(inventory: CorpusInventory, plan: MixPlan) -> DataFrame:
    """Return each document's sampled word count (``taken``) with its source's size and target."""
    key_cols = ["doc_id", "source", "size"]
    piece_sizes = plan.pieces.selectExpr(*key_cols, "end - start AS taken")
    by_doc = piece_sizes.unionByName(
        inventory.documents.withColumn("taken", lit(0))
    ).groupBy(*key_cols)
    return _join_sources(
        by_doc.agg(F.sum("taken").alias("taken")), plan.sources
    ).select("doc_id", "size", "source_size", "target", "taken", "source")


def build_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one ``docs`` row per sampled copy, with ``text`` trimmed to the sampled words."""
    key_cols = ["doc_id", "source", "size"]
    copies = plan.pieces.groupBy(*key_cols, "copy").agg(
        expr(
            "sort_array(array_except(collect_list(start), collect_list(end))) AS starts"
        ),
        expr(
            "sort_array(array_except(collect_list(end), collect_list(start))) AS ends"
        ),
    )
    copies_by_doc = copies.groupBy(struct(*key_cols).alias("key")).agg(
        collect_list(struct("starts", "ends")).alias("copies")
    )
    join_key = struct("doc_id", "source", word_count().alias("size"))
    rows = docs.select(join_key.alias("key"), struct("*").alias("row")).join(
        copies_by_doc, "key"
    )
    row_number = expr(
        "row_number() OVER (PARTITION BY key ORDER BY xxhash64(row.text))"
    )
    spaced_words = regexp_extract_all(
        "row.text", lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0
    )
    word_slices = zip_with(
        "starts", "ends", lambda s, e: F.slice(spaced_words, s + 1, e - s)
    )
    is_full_doc = expr("ends[0] - starts[0] = key.size")
    text = when(is_full_doc, col("row.text")).otherwise(
        array_join(flatten(word_slices), "")
    )
    return (
        rows.withColumn("place", row_number)
        .where("place = 1")
        .select("key", "row", inline("copies"))
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _allocate_quotas(
    spark: SparkSession,
    target_blocks: np.ndarray,
    max_blocks: np.ndarray,
    shard_blocks: int,
) -> DataFrame:
    """Compute each shard's quotas as the change in cumulative allocation from its start to end."""
    total_blocks = round(target_blocks.sum())

    def allocate_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            bounds = shard * shard_blocks, min((shard + 1) * shard_blocks, total_blocks)
            previous, cumulative = (
                allocate_sainte_lague(bound, target_blocks, max_blocks)
                for bound in bounds
            )
            source_ids = np.flatnonzero(cumulative > previous)
            columns = {
                "shard": np.full(len(source_ids), shard),
                "party": source_ids,
                "earlier": previous[source_ids],
                "quota": (cumulative - previous)[source_ids],
            }
            yield pa.record_batch(columns)

    shards = spark.range(-(-total_blocks // shard_blocks))
    return shards.mapInArrow(
        allocate_shards, "shard bigint, party bigint, earlier bigint, quota bigint"
    )


def _join_sources(documents: DataFrame, sources: DataFrame) -> DataFrame:
    source_lookup = sources.withColumnRenamed("source", "name")
    return documents.join(source_lookup, col("source").eqNullSafe(col("name"))).drop(
        "name"
    )


def _assign_words_to_blocks(
    documents: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each document's word range for every block of its source that it overlaps."""
    non_empty_docs = _join_sources(
        documents.where("size > 0"), sources.select("source", "party")
    )
    sort_key = expr(seeded_hash(settings.seed, "document order", "doc_id"))
    doc_offsets = with_offsets(
        non_empty_docs, "before", "party", sort_key, col("size"), ties=["size"]
    )
    width = settings.block_words
    block_ids = expr(
        f"explode(sequence(before DIV {width}, (before + size - 1) DIV {width}))"
    )
    return doc_offsets.withColumn("block", block_ids).selectExpr(
        "party",
        "block",
        "doc_id",
        "source",
        "size",
        f"greatest(block * {width} - before, 0) AS start",
        f"least((block + 1) * {width} - before, size) AS end",
    )
