"""Partitioning and shuffle helpers for corpus-scale data that avoid skew from hot keys."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, shiftright, struct

from gapwise.llm.arrays import find_run_bounds, to_list_array
from gapwise.plans.cluster import get_shuffle_partitions

MAX_BROADCAST_IDS = 2_000_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MB, unless the session already configures a size.

    Each batch is copied several times in the JVM and in Python, and larger ones are no faster.
    """
    spark.conf.set(
        BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, None) or "1m"
    )


def choose_shard_count(spark: SparkSession, size: int, shard_size: int) -> int:
    """Choose enough shards to fit ``size`` and, unless they would be tiny, to fill the cluster."""
    min_shards = math.ceil(size / shard_size)
    return max(
        min_shards,
        min(get_shuffle_partitions(spark), math.ceil(64 * size / shard_size)),
        1,
    )


def group_by_shard(shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries, which must be sorted by shard, into one row of list columns per shard.

    There is roughly one entry per word in the corpus, so packing them into lists avoids paying
    the per-row shuffle overhead for each one.
    """
    bounds = find_run_bounds(shards)
    list_columns = {
        name: to_list_array(values, bounds) for name, values in columns.items()
    }
    return pa.record_batch({"shard": shards[bounds[:-1]], **list_columns})


def broadcast_if_small(ids: DataFrame, limit: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Add a broadcast hint to materialized ids if within ``limit``, to avoid shuffling text."""
    return broadcast(ids) if ids.count() <= limit else ids


def with_offsets(
    df: DataFrame,
    output_column: str,
    key: str,
    sort_hash: Column,
    weight: Column,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative ``weight`` of the preceding rows with the same ``key``.

    Rows are ordered by ``sort_hash``, a uniform 64-bit hash, and then by ``ties``. The hash range
    is split into buckets that are summed independently, which spreads hot keys across all tasks.
    ``df`` is read twice, and its key must not be null.
    """
    bucket_bits = (2 * get_shuffle_partitions(df.sparkSession)).bit_length()
    bucketed = df.select(
        struct("*").alias("row"),
        F.col(key).alias("key"),
        sort_hash.alias("draw"),
        shiftright(sort_hash, 64 - bucket_bits).alias("slice"),
        weight.cast("bigint").alias("weight"),
    )
    bucket_totals = bucketed.groupBy("key", "slice").agg(
        F.sum("weight").alias("weight")
    )
    preceding_weight = _sum_preceding_weights(
        Window.partitionBy("key").orderBy("slice")
    )
    bucket_offsets = bucket_totals.select(
        "key", "slice", preceding_weight.alias("start")
    )
    bucket_window = Window.partitionBy("key", "slice").orderBy(
        "draw", *(f"row.{col}" for col in ties)
    )
    row_with_offset = F.col("row").withField(
        output_column, F.col("start") + _sum_preceding_weights(bucket_window)
    )
    return (
        bucketed.join(bucket_offsets, ["key", "slice"])
        .select(row_with_offset.alias("row"))
        .select("row.*")
    )


def _sum_preceding_weights(window) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("weight").over(running_window) - F.col("weight")
