"""Streaming sinks with exactly-once semantics across stops and restarts.

Rows are never dropped silently. Those that arrive too far out of order for table ``name`` can be
read from ``name_stale``.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import cached_property
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gapwise.functions.sql import aggregate, derive
from gapwise.functions.times import in_micros
from gapwise.operators.records import STREAM_KEYS
from gapwise.plans.cluster import (
    PARTITIONS_SETTING,
    look_up,
    settings,
    get_shuffle_partitions,
)
from gapwise.plans.recurrence import Recurrence
from gapwise.plans.streams import RunningAggregate
from gapwise.sources.feed import IS_ROW, Feed, marker
from gapwise.sources.folders import Folder
from gapwise.sources.store import StoredTable, build_upsert_schema
from gapwise.streaming.state import advance_live

# Query defaults, unless overridden by the session. RocksDB keeps state on disk, not on the heap.
_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.pollingDelay": "100ms",
}
_QUERY_START_LOCK = Lock()
_MIN_BUNDLE_STREAMS = 64
_MAX_BUNDLE_STREAMS = 1024
# Bundles are hash-partitioned, so each partition needs many of them to avoid skew.
_BUNDLES_PER_PARTITION = 16


class Outputs:
    """A folder of tables, each written by a streaming query with its own checkpoint.

    ``trigger`` is passed to ``DataStreamWriter.trigger``. By default a job processes all available
    data and `wait` then stops it; restarting it on the same folder resumes it. A query with
    ``follows`` set reads an upstream query's output and runs concurrently with it. The number of
    state ``partitions`` is fixed by the first run and defaults to the session's shuffle partitions.

    If most streams have rows in most batches, pass their approximate count as ``n_streams``. Their
    states are then grouped into bundles, whose count is also fixed by the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partitions: int | None = None,
        n_streams: int = 0,
        **trigger,
    ):
        self._spark = spark
        self.folder = folder
        self._n_streams = n_streams
        self._partitions = partitions or get_shuffle_partitions(spark)
        self._trigger = trigger or {"availableNow": True}
        self._readers: dict[str, Callable[[], DataFrame]] = {}
        self._leaders: list[StreamingQuery] = []
        self._followers: list[StreamingQuery] = []

    def advance(
        self, df: DataFrame, recurrence: Recurrence, order_by: Sequence[str], **options
    ) -> DataFrame:
        """Call `advance_live` with the bundle count recorded in this folder's checkpoints."""
        return advance_live(df, recurrence, order_by, bundles=self._bundles, **options)

    def append(self, name: str, df: DataFrame, follows: bool = False) -> None:
        """Append rows to a Parquet table, partitioned by ``stale`` if that column exists."""
        self._append(
            name, df, follows, [column for column in df.columns if column == "stale"]
        )

    def pass_on(self, name: str, df: DataFrame, follows: bool = False) -> DataFrame:
        """Materialise a stateful operator's output and read its non-stale rows back as a stream.

        This is needed because a query may have only one such operator. Each stream's rows in a
        batch go to a single file, so they stay ordered regardless of how files are read.
        """
        self._append(name, df, follows, partition_by=[])
        reader = self._spark.readStream.option("maxFilesPerTrigger", self._partitions)
        return _filter_by_staleness(
            reader.schema(df.schema).parquet(f"{self.folder}/{name}"), False
        )

    def prepare(
        self,
        name: str,
        feed: Feed,
        transform: Callable[[DataFrame], DataFrame],
        marks_progress: bool = False,
    ) -> Feed:
        """Apply a transform that needs to inspect each micro-batch, and return the resulting feed.

        ``transform`` is also applied to the whole stream to derive the schema. Each stream's rows
        in a batch go to a single file. With ``marks_progress``, every batch is followed by a
        progress marker with its maximum timestamp, which its rows also carry as ``_delivered``.
        """
        folder = Folder(self._spark, f"{self.folder}/{name}")
        folder.create()

        def publish_files(df: DataFrame, prefix: str) -> None:
            # A retry skips a completed write and moves only the files that are still staged.
            staging = Folder(self._spark, f"{self.folder}/_staged/{name}/{prefix}")
            if not staging.holds("_SUCCESS"):
                df.write.parquet(staging.path, "append")
            for part in staging.parts():
                folder.take_in(
                    f"{staging.path}/{part}",
                    f"{prefix}-{part}",
                    int(time.time() * 1000),
                )

        def add_delivery_time(df: DataFrame, max_micros: int | None) -> DataFrame:
            delivery_time = lit(max_micros).cast("bigint")
            return df.withColumn("_delivered", delivery_time) if marks_progress else df

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            max_micros = (
                batch_df.selectExpr(f"max({feed.micros})").first()[0]
                if marks_progress
                else None
            )
            df = transform(batch_df.where(IS_ROW).drop("_reached")).repartition(
                self._partitions, *STREAM_KEYS
            )
            publish_files(add_delivery_time(df, max_micros), f"{batch_id:010d}")
            if max_micros is not None:
                publish_files(
                    marker(batch_df.sparkSession, max_micros),
                    f"{batch_id:010d}-reached",
                )

        schema = add_delivery_time(transform(feed.rows()), None).schema
        self._start(name, feed.with_markers.writeStream.foreachBatch(write_batch))
        return replace(
            feed, path=folder.path, schema=schema, files_per_batch=self._partitions + 1
        )

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], remove_if: str = "false"
    ) -> None:
        """Upsert each micro-batch's changed rows into a `StoredTable`.

        A row with a non-null ``stale_id`` represents a stale record, and only that ID is stored.
        """
        table = self._table(name, key)
        stale_table = (
            self._table(f"{name}_stale", ["stale_id"])
            if "stale_id" in df.columns
            else None
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if stale_table is None:
                return _store(table, batch_df, batch_id, remove_if)
            try:
                _store(
                    stale_table,
                    batch_df.persist().select("stale_id").dropna(),
                    batch_id,
                )
                table.upsert(
                    batch_df.where("stale_id IS NULL").drop("stale_id"),
                    batch_id,
                    remove_if,
                )
            finally:
                batch_df.unpersist()

        self._on_change(name, df, write_batch)

    def summarise(
        self,
        name: str,
        partials: DataFrame,
        partial_key: Sequence[str],
        key: Sequence[str],
        partition_expr: str,
        summary_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Maintain a summary of a streaming aggregate, recomputing it only for changed keys.

        Update mode does not support chained aggregations, so the partial aggregates are stored too.
        They are partitioned by ``partition_expr``, an integer SQL expression over the key, and each
        batch reads only the partitions that it changed.
        """
        partials = derive(partials, shelf=partition_expr)
        table = self._table(name, key)
        table_options = {
            "schema": build_upsert_schema(partials),
            "partition_by": "shelf",
        }
        partials_table = self._table(
            f"{name}_parts", ["shelf", *partial_key], **table_options
        )

        def refresh_summary(batch_df: DataFrame, batch_id: int) -> None:
            _store(partials_table, batch_df.repartition("shelf"), batch_id)
            changed = partials_table.last_changes()
            changed_partitions = [
                row.shelf for row in changed.select("shelf").distinct().collect()
            ]
            candidates = (
                partials_table.read()
                .where(col("shelf").isin(changed_partitions))
                .drop("shelf")
            )
            affected = look_up(
                candidates, changed.select(*key).distinct(), key, "semi"
            ).persist()
            try:
                table.upsert(summary_fn(affected), batch_id)
            finally:
                affected.unpersist()

        self._on_change(name, partials, refresh_summary)

    def keep_stragglers(self, name: str, feed: Feed) -> None:
        """Store late rows, which lag a previously delivered file by at least the feed's delay.

        Regardless of batch boundaries, these include every row that a watermark on the feed's time
        column would drop.
        """
        table = self._table(name, [feed.identity])
        clock_table = self._table(f"{name}_clock", ["feed"])
        previous_max = RunningAggregate("max", "_micros", before=True).over(
            ["feed"], ["_file"]
        )
        columns = {"_micros": feed.micros, "_file": "_metadata.file_modification_time"}

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            file_times = derive(
                aggregate(batch_df, ["_file"], _micros="max(_micros)"), feed="0"
            )
            if clock_table.versions(before=batch_id):
                file_times = file_times.unionByName(
                    clock_table.read(before=batch_id), allowMissingColumns=True
                )
            # Small enough to broadcast: one row per file, plus one for all earlier batches.
            high_watermarks = broadcast(
                file_times.selectExpr("_file", f"{previous_max} AS _before")
            )
            is_late = f"{IS_ROW} AND _micros <= _before - {in_micros(feed.delay)}"
            late_rows = batch_df.join(high_watermarks, "_file").where(is_late)
            table.upsert(
                late_rows.drop(*columns, "_before", "_reached").distinct(), batch_id
            )
            clock_table.upsert(
                aggregate(file_times, ["feed"], _micros="max(_micros)"), batch_id
            )

        self._start(
            name,
            derive(feed.with_markers, **columns).writeStream.foreachBatch(write_batch),
        )

    def wait(self) -> None:
        """Block until the queries terminate. If one fails, the others are stopped."""
        try:
            while any(query.isActive for query in self._leaders):
                for query in self._leaders + self._followers:
                    query.awaitTermination(0.1)
            for query in self._leaders:
                query.awaitTermination()
            for query in self._followers:
                query.processAllAvailable()
        finally:
            self.stop()

    def stop(self) -> None:
        for queries in (self._leaders, self._followers):
            while queries:
                queries.pop().stop()

    def read(self, name: str) -> DataFrame:
        """Read the current contents of an output table."""
        return self._readers[name]()

    @cached_property
    def _bundles(self) -> int:
        """The bundle count, a multiple of the partitions so `prepare` keeps a bundle in one file.

        Each bundle adds milliseconds to every batch. Once there are enough to balance partitions,
        bundles therefore grow in size instead of number, as long as their state easily fits a task.
        """
        metadata_folder = Folder(self._spark, f"{self.folder}/_checkpoints/_bundles")
        if not metadata_folder.names():
            streams_per_partition = self._n_streams / self._partitions
            target_bundles = min(
                streams_per_partition / _MIN_BUNDLE_STREAMS, _BUNDLES_PER_PARTITION
            )
            bundles_per_partition = ceil(
                max(target_bundles, streams_per_partition / _MAX_BUNDLE_STREAMS)
            )
            Folder(
                self._spark,
                f"{metadata_folder.path}/{bundles_per_partition * self._partitions}",
            ).create()
        return int(metadata_folder.names()[0])

    def _append(
        self, name: str, df: DataFrame, follows: bool, partition_by: list[str]
    ) -> None:
        path = f"{self.folder}/{name}"

        def read() -> DataFrame:
            return self._spark.read.schema(df.schema).parquet(path)

        self._readers[name] = read
        if "stale" in df.columns:
            self._readers[name] = lambda: _filter_by_staleness(read(), False)
            self._readers[f"{name}_stale"] = lambda: _filter_by_staleness(read(), True)
        writer = df.writeStream.format("parquet").partitionBy(partition_by)
        self._start(name, writer.option("path", path), follows)

    def _table(self, name: str, key: Sequence[str], **table_options) -> StoredTable:
        table = StoredTable(self._spark, f"{self.folder}/{name}", key, **table_options)
        self._readers[name] = table.read
        return table

    def _on_change(
        self, name: str, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        # Updates require new data, so skip no-data micro-batches that only advance the watermark.
        writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
        self._start(
            name,
            writer,
            own={"spark.sql.streaming.noDataMicroBatches.enabled": "false"},
        )

    def _start(
        self,
        name: str,
        writer: DataStreamWriter,
        follows: bool = False,
        own: Mapping[str, str] | None = None,
    ) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/_checkpoints/{name}"
        )
        if not follows or "processingTime" in self._trigger:
            writer = writer.trigger(**self._trigger)
        # Override the session config only while the query starts and takes its own copy.
        with _QUERY_START_LOCK:
            conf = {
                key: self._spark.conf.get(key, default)
                for key, default in _DEFAULTS.items()
            }
            conf |= {PARTITIONS_SETTING: str(self._partitions), **(own or {})}
            with settings(self._spark, conf):
                (self._followers if follows else self._leaders).append(writer.start())


def _filter_by_staleness(df: DataFrame, stale: bool) -> DataFrame:
    return df.where(col("stale") == stale).drop("stale")


def _store(
    table: StoredTable, batch_df: DataFrame, batch_id: int, remove_if: str = "false"
) -> None:
    """Upsert a batch. If an earlier attempt stored it, still evaluate it once to commit state."""
    if table.has_reached(batch_id):
        batch_df.write.format("noop").mode("append").save()
    else:
        table.upsert(batch_df, batch_id, remove_if)
