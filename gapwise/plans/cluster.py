"""Cluster utilities for parallelism, concurrent actions and shared scratch storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from gapwise.functions.sql import aggregate, derive, quoted
from gapwise.sources.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_ACTIONS = 8
# Bitmap filter size in 64-bit words. Caps the broadcast size regardless of the number of keys.
BITMAP_FILTER_WORDS = 2**19

Materializer = Callable[..., DataFrame]

_JOB_FOLDERS: ContextVar[list[TemporaryFolder]] = ContextVar(
    "scratch folders of the current job"
)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, or the default parallelism if it is unset."""
    return int(
        spark.conf.get(PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], object]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_ACTIONS)) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def look_up(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table that has one row per key.

    Adaptive query execution broadcasts the lookup table if it is small and otherwise splits skewed
    partitions. Splitting requires a fresh shuffle on both sides, so the lookup table is rebalanced.
    """
    return rows.join(lookup_df.hint("rebalance"), list(on), how)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` without shuffling it, ahead of a join with the much smaller ``keys_df``.

    The join keys are hashed into a bitmap. All matching rows are kept, plus a few false positives.
    """
    if df.schema[key].dataType != keys_df.schema[key].dataType:
        # Equal keys of different types have different hashes.
        return df
    word_index = f"pmod(xxhash64({quoted(key)}), {BITMAP_FILTER_WORDS})"
    bit_mask = f"shiftleft(1L, pmod(hash({quoted(key)}), 64))"
    bitmap_df = aggregate(
        derive(keys_df, _word=word_index), ["_word"], _bits=f"bit_or({bit_mask})"
    )
    joined_df = derive(df, _word=word_index).join(broadcast(bitmap_df), "_word")
    return joined_df.where(f"(_bits & {bit_mask}) != 0").drop("_word", "_bits")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration values, restoring them on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    changed = [name for name, value in values.items() if value != previous[name]]
    for name in changed:
        spark.conf.set(name, values[name])
    try:
        yield
    finally:
        for name in changed:
            if previous[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous[name])


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder in the shared checkpoint directory, scoped to the job or the application."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    _JOB_FOLDERS.get([]).append(folder)
    return folder.path


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete a job's scratch folders on exit. The job must write out all its results first."""
    folders = []
    token = _JOB_FOLDERS.set(folders)
    try:
        yield
    finally:
        _JOB_FOLDERS.reset(token)
        for folder in folders:
            folder.remove()


def pin(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize rows to shared storage, so that reuse or executor loss only costs a scan."""
    return _materialize_to_folder(
        create_scratch_folder(rows.sparkSession), rows, partition_by
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``pin`` for a multi-step job, and delete its tables on exit.

    Within the block, each step's shuffle files are also cleaned up as soon as it is materialized.
    """
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    try:
        with settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
            yield partial(_materialize_to_folder, folder.path)
    finally:
        folder.remove()


def _materialize_to_folder(
    folder: str, rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    path = f"{folder}/rows-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gapwise-"))
    return sc.getCheckpointDir()
