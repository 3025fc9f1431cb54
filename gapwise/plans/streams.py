"""Ordered streams of rows, with skew-tolerant running aggregates and sliding windows.

A plain window function processes a whole stream in one task. That suits short streams but does not
scale to one that holds a third of the table, so the two are handled separately. Short streams share
one shuffle. Long streams are split into blocks of consecutive rows, and each block receives what it
needs from the preceding ones: their partial aggregates for a running aggregate, or their trailing
rows for a sliding window.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil, prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from gapwise.functions.sql import aggregate, derive, comma_separated, quoted
from gapwise.plans.cluster import look_up, pin, get_shuffle_partitions

SPLIT_SETTING = "spark.gapwise.minRowsToSplit"
DEFAULT_SPLIT_ROWS = 20_000
MAX_BLOCK_ROWS = 250_000
# The task count scales with the table, so that each task sorts at most about this many rows.
TASK_ROWS = 250_000
MAX_TASK_ROWS = 5_000_000
# A stream counts as long only if it exceeds 1 / LONG_ONE_IN of all rows, or MAX_TASK_ROWS.
LONG_ONE_IN = 10_000
# Up to this many long streams get a partition each. Beyond that, hash partitioning is even enough.
MAX_NUMBERED_PARTITIONS = 256
# Blocks are hash partitioned, which only balances the load with several blocks per task.
BLOCKS_PER_TASK = 8

# Window functions and subqueries are the expressions that may shuffle or reorder rows.
_WINDOW_OR_SUBQUERY_PATTERN = re.compile(r"\b(over|select)\b", re.IGNORECASE)


@dataclass(frozen=True)
class StreamSizes:
    """Size statistics for a table's streams.

    ``is_long`` is a SQL predicate matching the rows of long streams, or None if there are none.
    ``longest`` is an upper bound on their length, and ``lane`` is a SQL expression that gives each
    of the ``n_long`` streams a partition index. ``width`` is the parallelism for ``n_rows`` rows.
    """

    longest: int
    split_rows: int
    width: int
    is_long: str | None
    lane: str = "0"
    has_short: bool = True
    n_rows: int = 0
    n_long: int = 1

    @property
    def tasks(self) -> int:
        return _round_to_full_waves(self.width, self.n_rows)

    def spread(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Repartition a large table for a join, which would otherwise use a fixed task count."""
        return (
            rows.repartition(self.tasks, *by)
            if by and self.tasks > self.width
            else rows
        )

    @property
    def block_rows(self) -> int:
        balanced_size = self.longest // (BLOCKS_PER_TASK * self.width)
        return min(max(balanced_size, self.split_rows // 4, 1), MAX_BLOCK_ROWS)


def choose_task_count(spark: SparkSession, n_rows: int) -> int:
    """Scale the session's shuffle partition count down for a small table or up for a large one."""
    return _round_to_full_waves(_choose_parallelism(spark, n_rows), n_rows)


def measure_stream_sizes(rows: DataFrame, keys: Sequence[str]) -> StreamSizes:
    """Count rows per stream and detect long streams, which exceed a quarter of an average task.

    Only the key columns are read, and counts are partially aggregated before the shuffle.
    """
    spark = rows.sparkSession
    split_threshold = _get_split_threshold(rows.sparkSession)
    key_hash = f"xxhash64({comma_separated(keys)})"
    has_null_key = " OR ".join(f"{quoted(key)} IS NULL" for key in keys)
    counts_df = (
        rows.selectExpr(f"{key_hash} AS stream", f"{has_null_key} AS keyless")
        .rollup("stream")
        .agg(F.expr("count(*) AS n"), F.expr("any(keyless) AS keyless"))
        .where(f"stream IS NULL OR n > {split_threshold}")
        .orderBy(F.expr("-n"))
    )
    top_counts = counts_df.take(LONG_ONE_IN)
    if top_counts and top_counts[0].n > (LONG_ONE_IN - 1) * MAX_TASK_ROWS:
        top_counts = counts_df.take(top_counts[0].n // MAX_TASK_ROWS + 1)
    if any(row.keyless for row in top_counts):
        raise ValueError(f"every row needs a value in {', '.join(keys)}")
    lengths = {row.stream: row.n for row in top_counts}
    total_rows = lengths.pop(None, 0)
    max_length = max(lengths.values(), default=0)
    tasks = choose_task_count(spark, total_rows)
    skew_threshold = max(
        split_threshold, min(total_rows // min(4 * tasks, LONG_ONE_IN), MAX_TASK_ROWS)
    )
    long_lengths = {
        f"{stream_hash}L": n for stream_hash, n in lengths.items() if n > skew_threshold
    }
    sizes = StreamSizes(
        max_length,
        split_threshold,
        _choose_parallelism(spark, total_rows),
        None,
        n_rows=total_rows,
    )
    if not long_lengths:
        return sizes
    partition_expr = f"pmod({key_hash}, {tasks})"
    if len(long_lengths) <= MAX_NUMBERED_PARTITIONS:
        partition_expr = f"array_position(array({', '.join(long_lengths)}), {key_hash})"
    is_long = f"{key_hash} IN ({', '.join(long_lengths)})"
    has_short = sum(long_lengths.values()) < total_rows
    return replace(
        sizes,
        is_long=is_long,
        lane=partition_expr,
        has_short=has_short,
        n_long=len(long_lengths),
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A running ``sum``, ``min``, ``max`` or ``last`` of a value within a stream, ignoring nulls.

    The current row is included unless ``before`` is set. An empty sum is 0.
    """

    kind: str
    value: str
    before: bool = False

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> str:
        """Return the SQL window expression for the running aggregate."""
        agg_expr = (
            f"last({self.value}, true)"
            if self.kind == "last"
            else f"{self.kind}({self.value})"
        )
        frame_end = "1 PRECEDING" if self.before else "CURRENT ROW"
        window_expr = (
            f"{agg_expr} OVER (PARTITION BY {comma_separated(partition_by)} ORDER BY {comma_separated(order_by)}"
            f" ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
        )
        return f"coalesce({window_expr}, 0)" if self.kind == "sum" else window_expr

    def total(self, order_by: Sequence[str]) -> str:
        """Return SQL that aggregates a whole block."""
        if self.kind == "last":
            sort_key = (
                f"if({self.value} IS NOT NULL, ({comma_separated(order_by)}), NULL)"
            )
            return f"max_by({self.value}, {sort_key})"
        return f"{self.kind}({self.value})"

    def merge(self, earlier: str, own: str) -> str:
        """Return SQL that merges the aggregates of the preceding blocks and the current block."""
        if self.kind == "sum":
            return f"{earlier} + {own}"
        merge_function = {"min": "least", "max": "greatest", "last": "coalesce"}[
            self.kind
        ]
        return f"{merge_function}({own}, {earlier})"


@dataclass(frozen=True)
class Streams:
    """Rows grouped into streams by ``keys``, with a zero-based sequence number ``seq`` in each.

    ``short`` and ``long`` have the same columns, and either may be None. ``stored`` means that
    ``long`` is read directly from storage and is cheap to scan twice.

    The remaining fields avoid redundant shuffles of the short streams. ``dealt_by`` lists their
    partitioning keys, if only a subset of ``keys``. ``in_order`` is a DataFrame in which each
    stream is known to be contiguous and sorted, and is valid only while it is ``short`` itself.
    While Spark also tracks that ordering, ``sorted_by`` lists the sort keys equivalent to ``seq``.
    """

    keys: tuple[str, ...]
    sizes: StreamSizes
    short: DataFrame | None
    long: DataFrame | None = None
    stored: bool = True
    dealt_by: tuple[str, ...] = ()
    in_order: DataFrame | None = None
    sorted_by: tuple[str, ...] = ()

    @property
    def frame(self) -> DataFrame:
        """The union of the long and short streams."""
        dfs = [df for df in (self.long, self.short) if df is not None]
        return reduce(DataFrame.unionByName, dfs)

    def transform(
        self, step: Callable[..., DataFrame], /, *args, **kwargs
    ) -> "Streams":
        """Apply a row-wise transformation, such as a projection or a lookup."""
        short_df = self.short and step(self.short, *args, **kwargs)
        return replace(
            self, short=short_df, long=self.long and step(self.long, *args, **kwargs)
        )

    def project(self, step: Callable[[DataFrame], DataFrame], *exprs: str) -> "Streams":
        """Apply a projection or filter, which preserves row order unless its ``exprs`` change it."""
        result = self.transform(step)
        preserves_order = self.in_order is self.short and not any(
            map(_WINDOW_OR_SUBQUERY_PATTERN.search, exprs)
        )
        return replace(
            result, in_order=result.short if preserves_order else None, sorted_by=()
        )

    def derive(self, /, **columns: str) -> "Streams":
        if any(columns.get(name, name) != name for name in (*self.keys, "seq")):
            return self.transform(derive, **columns)
        result = self.project(lambda rows: derive(rows, **columns), *columns.values())
        return replace(
            result, sorted_by=() if columns.keys() & self.sorted_by else self.sorted_by
        )

    def where(self, condition: str) -> "Streams":
        return self.transform(lambda rows: rows.where(condition))

    def select(self, *columns: str) -> "Streams":
        """Select the keys, ``seq`` and the given SQL expressions."""
        return self.project(
            lambda rows: rows.selectExpr(*self.keys, "seq", *columns), *columns
        )

    def drop(self, *columns: str) -> "Streams":
        return self.project(lambda rows: rows.drop(*columns))

    def head(self, n: int) -> "Streams":
        """Return the first ``n`` rows of every stream."""
        sizes = replace(self.sizes, longest=min(self.sizes.longest, n))
        return replace(self.where(f"seq < {n}"), sizes=sizes)

    def join(self, lookup_df: DataFrame) -> "Streams":
        """Left join ``lookup_df``, which must have at most one row per stream.

        Its rows for the long streams are broadcast if small enough; otherwise Spark splits the join.
        """
        join_keys = [key for key in self.keys if key in lookup_df.columns]
        dtypes = dict(self.frame.dtypes)
        joined = self
        if self.short is not None:
            # Rows partitioned by a subset of the keys would be shuffled to a fixed task count.
            needs_repartition = self.dealt_by and len(join_keys) == len(self.keys)
            short_df = self.sizes.spread(
                self.short, join_keys if needs_repartition else ()
            ).join(lookup_df, join_keys, "left")
            joined = replace(
                self,
                short=short_df,
                dealt_by=() if needs_repartition else self.dealt_by,
            )
        if self.long is None:
            return joined
        cast_df = derive(
            lookup_df,
            **{key: f"cast({quoted(key)} AS {dtypes[key]})" for key in join_keys},
        )
        return replace(
            joined,
            long=look_up(
                self.long, cast_df.where(self.sizes.is_long), join_keys, "left"
            ),
        )

    def join_in_order(self, lookup_df: DataFrame) -> "Streams":
        """Like `join`, for a narrow table joined before an order-dependent transformation.

        The short streams request their previous partitioning and sort order, which is free after
        a hash join.
        """
        joined = self.join(lookup_df)
        if self.short is None or self.in_order is not self.short or not self.sorted_by:
            return joined
        join_keys = [key for key in self.keys if key in lookup_df.columns]
        hash_joined_df = self.short.join(
            lookup_df.hint("shuffle_hash"), join_keys, "left"
        )
        partitioned_df = hash_joined_df.repartition(self.sizes.tasks, *self.keys)
        short_df = partitioned_df.sortWithinPartitions(*self.keys, *self.sorted_by)
        return replace(joined, short=short_df, in_order=short_df)

    def repeat(self, /, **choices: Sequence[str]) -> "Streams":
        """Make one independent copy of every stream per combination of the given SQL values.

        For a large table, the short streams are repartitioned before they are exploded.
        """
        replicated = self
        partition_expr = self.sizes.lane
        n_copies = prod(map(len, choices.values()))
        sizes = replace(self.sizes, n_rows=self.sizes.n_rows * n_copies)
        partition_keys = ()
        if self.short is not None and sizes.tasks > sizes.width:
            partition_keys = self.keys
            replicated = replace(
                self, short=self.short.repartition(sizes.tasks, *partition_keys)
            )
        for name, values in choices.items():
            array_expr = f"array({', '.join(values)})"
            replicated = replicated.transform(
                derive, **{name: f"explode({array_expr})"}
            )
            partition_expr = f"({partition_expr}) * {len(values)} + array_position({array_expr}, {name})"
        sizes = replace(sizes, lane=partition_expr, n_long=sizes.n_long * n_copies)
        return replace(
            replicated,
            keys=(*self.keys, *choices),
            sizes=sizes,
            dealt_by=partition_keys,
        )

    def running(
        self,
        aggregates: Mapping[str, RunningAggregate],
        by: Sequence[str] = (),
        tiebreakers: Sequence[str] = (),
    ) -> "Streams":
        """Add running aggregates per stream, further partitioned by the non-null columns ``by``.

        Rows with the same ``seq`` are ordered by the ``tiebreakers`` columns.
        """
        partition_by = [*self.keys, *by]
        order_by = ["seq", *tiebreakers]
        is_presorted = (
            self.in_order is self.short and self.sorted_by and not (by or tiebreakers)
        )

        def aggregate_short(rows: DataFrame) -> DataFrame:
            if is_presorted:
                exprs = {
                    name: agg.over(partition_by, self.sorted_by)
                    for name, agg in aggregates.items()
                }
                return derive(rows, **exprs)
            # Partition by the stream keys only, so that later steps need no further shuffle.
            partitioned_df = rows.repartition(self.sizes.tasks, *self.keys)
            return derive(
                partitioned_df,
                **{
                    name: agg.over(partition_by, order_by)
                    for name, agg in aggregates.items()
                },
            )

        def aggregate_long(rows: DataFrame) -> DataFrame:
            block_keys = [*partition_by, "_block"]
            rows = derive(rows, _block=f"seq div {self.sizes.block_rows}")
            prefix_aggs = {
                f"_earlier_{i}": agg for i, agg in enumerate(aggregates.values())
            }
            prefix_df = derive(
                aggregate(
                    rows,
                    block_keys,
                    **{name: agg.total(order_by) for name, agg in prefix_aggs.items()},
                ),
                **{
                    name: RunningAggregate(agg.kind, name, before=True).over(
                        partition_by, ["_block"]
                    )
                    for name, agg in prefix_aggs.items()
                },
            )
            exprs = [
                agg.merge(name, agg.over(block_keys, order_by))
                for name, agg in prefix_aggs.items()
            ]
            joined_df = self.sizes.spread(rows, block_keys).join(prefix_df, block_keys)
            merged_df = derive(joined_df, **dict(zip(aggregates, exprs)))
            return merged_df.drop("_block", *prefix_aggs)

        result = self.by_length(aggregate_short, aggregate_long)
        return replace(result, in_order=result.short) if is_presorted else result

    def overall(self, /, **aggregates: str) -> "Streams":
        """Add scalar SQL aggregates of the whole stream to each of its rows.

        Aggregates of long streams are broadcast, as there are only a few values for each stream
        detected by `measure_stream_sizes`.
        """
        keys = list(self.keys)
        window = f"OVER (PARTITION BY {comma_separated(self.keys)})"
        return self.by_length(
            lambda rows: derive(
                rows, **{name: f"{expr} {window}" for name, expr in aggregates.items()}
            ),
            lambda rows: rows.join(
                broadcast(aggregate(rows, keys, **aggregates)), keys
            ),
        )

    def sliding(
        self,
        lookback: int,
        step: Callable[[DataFrame, Sequence[str]], DataFrame],
        position: str = "seq",
    ) -> "Streams":
        """Apply ``step(rows, partition_by)``, whose window covers at most ``lookback`` prior rows.

        Each block of a long stream is padded with copies of the preceding rows, dropped afterwards.
        """
        block_size = max(self.sizes.block_rows, lookback)
        current_block = f"{position} div {block_size}"
        last_block = f"({position} + {lookback}) div {block_size}"

        def apply_in_blocks(rows: DataFrame) -> DataFrame:
            padded_df = derive(
                rows, _block=f"explode(sequence({current_block}, {last_block}))"
            )
            return (
                step(padded_df, [*self.keys, "_block"])
                .where(f"_block = {current_block}")
                .drop("_block")
            )

        return self.by_length(lambda rows: step(rows, self.keys), apply_in_blocks)

    def by_length(
        self,
        transform_short: Callable[[DataFrame], DataFrame],
        transform_long: Callable[[DataFrame], DataFrame],
    ) -> "Streams":
        """Apply one transformation to the short streams and an equivalent one to the long streams."""
        long_df = self.long and transform_long(
            self.long if self.stored else pin(self.long)
        )
        return replace(
            self,
            short=self.short and transform_short(self.short),
            long=long_df,
            stored=False,
        )


def order_streams(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    preprocess: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    join_keys: Sequence[str] = (),
) -> Streams:
    """Deduplicate on ``keys`` and ``order_by``, and assign sequence numbers within each stream.

    ``preprocess`` is a join or filter applied before the shuffle by stream. A large group of
    duplicates makes its stream long, so it is deduplicated before ``preprocess`` runs. When joining
    another large table, pass ``join_keys`` so that the join's task count scales with the row count.
    """
    sizes = measure_stream_sizes(rows, keys)

    def number_short_streams(df: DataFrame) -> DataFrame:
        return _number_by_window(
            preprocess(sizes.spread(df, join_keys)), keys, order_by, sizes.tasks
        )

    if sizes.is_long is None:
        short_df = number_short_streams(rows)
        return Streams(
            tuple(keys), sizes, short_df, in_order=short_df, sorted_by=tuple(order_by)
        )
    short_df = (
        number_short_streams(rows.where(f"NOT {sizes.is_long}"))
        if sizes.has_short
        else None
    )
    deduped_long_df = rows.where(sizes.is_long).dropDuplicates([*keys, *order_by])
    deduped_long_df = sizes.spread(deduped_long_df, join_keys)
    long_df, max_length = _number_by_range_partition(
        preprocess(deduped_long_df), keys, order_by, sizes.tasks
    )
    sizes = replace(sizes, longest=max_length)
    return Streams(
        tuple(keys),
        sizes,
        short_df,
        long_df,
        in_order=short_df,
        sorted_by=tuple(order_by),
    )


def order_table(rows: DataFrame, order_by: Sequence[str]) -> Streams:
    """Number a whole table as one long stream, whose length is ``sizes.longest``.

    Rows must be unique on ``order_by``.
    """
    spark, keys = rows.sparkSession, ("_table",)
    tasks = get_shuffle_partitions(spark)
    long_df, n_rows = _number_by_range_partition(
        derive(rows, _table="0"), keys, order_by, tasks
    )
    return Streams(
        keys,
        StreamSizes(n_rows, _get_split_threshold(spark), tasks, is_long="true"),
        None,
        long_df,
    )


def _get_split_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(SPLIT_SETTING, None) or DEFAULT_SPLIT_ROWS)


def _choose_parallelism(spark: SparkSession, n_rows: int) -> int:
    target_parallelism = max(
        spark.sparkContext.defaultParallelism, n_rows // _get_split_threshold(spark)
    )
    return min(get_shuffle_partitions(spark), target_parallelism)


def _round_to_full_waves(width: int, n_rows: int) -> int:
    """Round the task count up to a multiple of ``width`` to avoid idle cores in the last wave."""
    return width * max(ceil(n_rows / (width * TASK_ROWS)), 1)


def _number_by_window(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], tasks: int
) -> DataFrame:
    window = f"OVER (PARTITION BY {comma_separated(keys)} ORDER BY {comma_separated(order_by)})"
    numbered_df = derive(
        rows.repartition(tasks, *keys),
        seq=f"dense_rank() {window} - 1L",
        _original=f"rank() {window} = row_number() {window}",
    )
    return numbered_df.where("_original").drop("_original")


def _number_by_range_partition(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], tasks: int
) -> tuple[DataFrame, int]:
    """Number rows within sorted range partitions, offset by the row counts of preceding ones.

    Return the numbered rows and the length of the longest stream.
    """
    sorted_df = rows.repartitionByRange(tasks, *keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed_df = pin(
        derive(
            sorted_df,
            _range="spark_partition_id()",
            _place="monotonically_increasing_id()",
        )
    )
    segment_keys = [*keys, "_range"]
    segment_end = RunningAggregate("sum", "n").over(keys, ["_range"])
    # Segments start only at partition or long-stream boundaries, which bounds the rows collected.
    offsets = (
        aggregate(indexed_df, segment_keys, n="count(*)", first_place="min(_place)")
        .selectExpr(
            *segment_keys,
            f"{segment_end} - n - first_place AS _shift",
            f"{segment_end} AS _end",
        )
        .toArrow()
    )
    joined_df = indexed_df.join(
        broadcast(rows.sparkSession.createDataFrame(offsets)), segment_keys
    )
    numbered_df = derive(joined_df, seq="_place + _shift").drop(
        "_range", "_place", "_shift", "_end"
    )
    return numbered_df, max(offsets["_end"].to_pylist(), default=0)
