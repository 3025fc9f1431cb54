"""Stateful computations in which each row depends on the results of the preceding rows.

Spark partitions and sorts the streams and marks their boundaries. A task then passes each stream to
a small stateful processor, one Arrow batch at a time, so memory does not grow with stream length.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from decimal import Decimal
from functools import partial
from itertools import chain, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapwise.functions.money import MICROS_TYPE, micros_to_money_sql
from gapwise.functions.sql import derive, comma_separated, quoted, struct
from gapwise.plans.cluster import pin, create_scratch_folder
from gapwise.plans.streams import MAX_TASK_ROWS, TASK_ROWS, Streams

SEGMENT_SETTING = "spark.gapwise.segmentRows"
# Each segment needs a Spark job, so segment size grows with stream length, up to the task limit.
MIN_SEGMENT_ROWS = TASK_ROWS
PREFERRED_SEGMENTS = 200

RowBatch = Mapping[str, np.ndarray]


class Checkpointable:
    """Base class for saving the attributes listed in ``remembers`` as JSON and restoring them.

    These attributes can be JSON values, NumPy arrays or other `Checkpointable` objects.
    """

    remembers: tuple[str, ...] = ()

    def snapshot(self) -> dict:
        return {name: getattr(self, name) for name in self.remembers}

    def restore(self, state: dict) -> None:
        for name in self.remembers:
            current = getattr(self, name)
            if isinstance(current, Checkpointable):
                current.restore(state[name])
            elif isinstance(current, np.ndarray):
                shape = (len(state[name]), *current.shape[1:])
                setattr(self, name, np.array(state[name], current.dtype).reshape(shape))
            else:
                setattr(self, name, state[name])


class StreamProcessor(Checkpointable, ABC):
    """Stateful processor for a single stream."""

    @abstractmethod
    def advance(self, rows: RowBatch) -> Mapping[str, Sequence]:
        """Process the stream's next batch of rows and return their output columns.

        Spark array columns are passed as matrices, and numeric nulls as NaN.
        """


# Processors for distinct streams, paired with their next input rows or with the resulting outputs.
ProcessorInputs = Iterable[tuple[StreamProcessor, RowBatch]]
ProcessorOutputs = Iterator[tuple[StreamProcessor, Mapping[str, Sequence]]]


def one_by_one(turns: ProcessorInputs) -> ProcessorOutputs:
    """Run each stream's processor separately."""
    return ((processor, processor.advance(rows)) for processor, rows in turns)


@dataclass(frozen=True)
class Recurrence:
    """Specification for running a `StreamProcessor` over rows.

    ``inputs`` are SQL expressions evaluated on every row. ``settings`` are evaluated on a stream's
    first row and passed to ``start`` as keyword arguments. ``outputs`` maps each added column to its
    SQL type; `MICROS_TYPE` columns are converted to money. Columns in ``consumes`` are dropped.
    ``advance_all`` receives all streams in a batch and may share computation across them.
    """

    start: Callable[..., StreamProcessor]
    inputs: Mapping[str, str]
    outputs: Mapping[str, str]
    settings: Mapping[str, str] = field(default_factory=dict)
    consumes: Sequence[str] = ()
    advance_all: Callable[[ProcessorInputs], ProcessorOutputs] = one_by_one

    @property
    def settings_json(self) -> str:
        return f"to_json({struct(self.settings)})"

    @property
    def output_ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.outputs.items())

    def open(self, settings: str, state: str | None) -> StreamProcessor:
        """Create a stream's processor, restoring its saved state if provided."""
        processor = self.start(**json.loads(settings, parse_float=Decimal))
        if state is not None:
            processor.restore(json.loads(state))
        return processor

    def with_money(self, rows: DataFrame) -> DataFrame:
        """Convert `MICROS_TYPE` output columns from millionths to money amounts."""
        amounts = {
            name: micros_to_money_sql(name)
            for name, dtype in self.outputs.items()
            if dtype == MICROS_TYPE
        }
        return derive(rows, **amounts) if amounts else rows


def take(rows: RowBatch, indexer: slice | np.ndarray) -> RowBatch:
    """Select the same rows from every column of a batch."""
    return {name: values[indexer] for name, values in rows.items()}


def to_json(value: object) -> str:
    """Serialize plain values, arrays and `Checkpointable` objects as JSON at full float precision."""
    return json.dumps(value, default=_to_serializable, separators=(",", ":"))


def advance(
    rows: DataFrame,
    group: Sequence[str],
    recurrence: Recurrence,
    tasks: int,
    states: DataFrame | None = None,
    save: bool = False,
    lane: str | None = None,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Run a recurrence over groups of bounded size in ``seq`` order and add its output columns.

    A group resumes from its ``state`` in ``states``, if present. With ``save``, the last row of each
    group holds the final state in a ``state`` column. ``lane`` is a SQL expression that assigns
    partition IDs when there are few groups, since hashing would put some in the same partition.
    Rows already in ``tasks`` partitions by ``dealt_by``, a subset of ``group``, are not reshuffled.
    """
    select_exprs, map_fn, schema = _build_task_spec(rows, recurrence)
    # Each state is passed as an extra row with a null `seq`, which sorts first in its group.
    # Co-partitioning the states with already grouped rows avoids shuffling those rows again.
    if states is not None:
        rows = rows.unionByName(
            states.repartition(tasks, *group), allowMissingColumns=True
        )
    if lane is None:
        rows = rows.repartition(tasks, *(dealt_by or group))
    else:
        rows = derive(rows, _lane=f"int(({lane}) % {tasks})").repartitionById(
            tasks, "_lane"
        )
        group = ["_lane", *group]
    # The window also forces Spark to keep each group's rows contiguous and sorted.
    window = f"OVER (PARTITION BY {comma_separated(group)} ORDER BY seq)"
    marked_df = rows.selectExpr(
        *select_exprs,
        "seq",
        f"if(lag(seq) {window} IS NULL, {recurrence.settings_json}, NULL) AS _settings",
        f"lag(state) {window} AS _state" if states else "string(NULL) AS _state",
        f"lead(seq) {window} IS NULL AS _save" if save else "false AS _save",
    ).where("seq IS NOT NULL")
    result_df = marked_df.mapInArrow(map_fn, schema)
    return recurrence.with_money(result_df if save else result_df.drop("state"))


def advance_in_place(
    rows: DataFrame, group: Sequence[str], recurrence: Recurrence
) -> DataFrame:
    """Like `advance`, but without a shuffle or sort. Groups must be contiguous and sorted."""
    select_exprs, map_fn, schema = _build_task_spec(rows, recurrence)
    marked_df = rows.selectExpr(
        *select_exprs,
        f"xxhash64({comma_separated(group)}) AS _group",
        f"{recurrence.settings_json} AS _opening",
    )
    result_df = marked_df.mapInArrow(
        lambda batches: map_fn(_mark_group_starts(batches)), schema
    )
    return recurrence.with_money(result_df.drop("state"))


def scan_streams(
    streams: Streams,
    recurrence: Recurrence,
    states: DataFrame | None = None,
    save: bool = False,
) -> Streams:
    """Run a recurrence over entire streams. See `advance` for ``states`` and ``save``.

    Each row depends on the previous one, so a long stream cannot be parallelized. Instead it is
    split into sequential segments, each a separate job that resumes from the previous checkpoint.
    No task holds the whole stream, and a failed task only recomputes one segment. Short streams
    are not materialized; they are pipelined into the next step within the same tasks.
    """
    scanned = _advance_short_streams(streams, recurrence, states, save)
    if streams.long is None:
        return scanned
    long_df = _scan_long_streams(streams, recurrence, states, save)
    return replace(
        scanned, long=long_df, stored=not _get_passthrough_columns(streams, recurrence)
    )


def scan_with_lookback(
    streams: Streams, recurrence: Recurrence, lookback: int
) -> Streams:
    """Run a recurrence that needs at most ``lookback`` preceding rows, so blocks run in parallel."""
    advance_blocks = partial(advance, recurrence=recurrence, tasks=streams.sizes.tasks)
    long_df = replace(streams, short=None).sliding(lookback, advance_blocks).long
    return replace(
        _advance_short_streams(streams, recurrence), long=long_df, stored=False
    )


def _advance_short_streams(
    streams: Streams,
    recurrence: Recurrence,
    states: DataFrame | None = None,
    save: bool = False,
) -> Streams:
    """Process the short streams, avoiding a second sort because sorting buffers a task's rows."""
    short_df = streams.short
    keys = streams.keys
    tasks = streams.sizes.tasks
    if short_df is None:
        return streams
    if short_df is streams.in_order and states is None and not save:
        short_df = advance_in_place(short_df, keys, recurrence)
    else:
        short_df = advance(
            short_df, keys, recurrence, tasks, states, save, dealt_by=streams.dealt_by
        )
    return replace(
        streams, short=short_df, in_order=short_df, sorted_by=(), dealt_by=()
    )


def _build_task_spec(
    rows: DataFrame, recurrence: Recurrence
) -> tuple[list[str], Callable, StructType]:
    """Return the input SQL expressions, map function and output schema for ``mapInArrow``."""
    retained_fields = [
        column for column in rows.schema if column.name not in recurrence.consumes
    ]
    # Deduplicate the expressions and reference them by position, which works for any column name.
    exprs = [quoted(column.name) for column in retained_fields]
    inputs = {
        name: quoted(sql) if quoted(sql) in exprs else sql
        for name, sql in recurrence.inputs.items()
    }
    exprs = list(dict.fromkeys([*exprs, *inputs.values()]))
    added_schema = StructType.fromDDL(f"{recurrence.output_ddl}, state string")
    positions = {name: exprs.index(sql) for name, sql in inputs.items()}
    map_fn = partial(
        _run_batches,
        recurrence,
        positions,
        len(retained_fields),
        to_arrow_schema(added_schema),
    )
    select_exprs = [f"{sql} AS _{position}" for position, sql in enumerate(exprs)]
    return select_exprs, map_fn, StructType(retained_fields + added_schema.fields)


def _mark_group_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the first row of each group, as the window functions in `advance` do."""
    previous_group = None
    for batch in filter(len, batches):
        groups = batch["_group"].to_numpy()
        nulls = pa.nulls(len(batch), pa.string())
        is_start = np.append(
            int(groups[0]) != previous_group, groups[1:] != groups[:-1]
        )
        previous_group = int(groups[-1])
        settings = batch["_opening"].take(
            pa.array(np.arange(len(batch)), mask=~is_start)
        )
        marked = batch.append_column("_settings", settings)
        yield marked.append_column("_state", nulls).append_column("_save", nulls)


def _get_passthrough_columns(streams: Streams, recurrence: Recurrence) -> set[str]:
    """Return the columns that the recurrence neither reads nor consumes."""
    used_cols = {
        *streams.keys,
        "seq",
        *recurrence.inputs.values(),
        *recurrence.settings.values(),
    }
    return set(streams.long.columns) - used_cols - set(recurrence.consumes)


def _scan_long_streams(
    streams: Streams, recurrence: Recurrence, states: DataFrame | None, save: bool
) -> DataFrame:
    """Scan segments using only the required columns, then join the others back in parallel."""
    spark = streams.long.sparkSession
    max_length = streams.sizes.longest
    default_size = min(
        max(max_length // PREFERRED_SEGMENTS, MIN_SEGMENT_ROWS), MAX_TASK_ROWS
    )
    segment_size = int(spark.conf.get(SEGMENT_SETTING, None) or default_size)
    segments_df = derive(streams.long, _segment=f"seq div {segment_size}")
    n_segments = max(ceil(max_length / segment_size), 1)
    has_passthrough = bool(_get_passthrough_columns(streams, recurrence))
    join_keys = [*streams.keys, "seq"]
    if n_segments > 1 or (has_passthrough and not streams.stored):
        # A partitioned write sorts each task's rows, and a compressed input split can be very large.
        blocks_df = derive(segments_df, _block=f"seq div {streams.sizes.block_rows}")
        repartitioned_df = streams.sizes.spread(
            blocks_df, [*streams.keys, "_block"]
        ).drop("_block")
        segments_df = pin(repartitioned_df, partition_by=["_segment"])
    if not has_passthrough:
        return _run_segment_stages(
            streams, segments_df, recurrence, n_segments, states, save
        )
    non_key_cols = [name for name in segments_df.columns if name not in join_keys]
    pruned_recurrence = replace(recurrence, consumes=non_key_cols)
    output_df = _run_segment_stages(
        streams, segments_df, pruned_recurrence, n_segments, states, save
    )
    passthrough_df = segments_df.drop("_segment", *recurrence.consumes)
    return streams.sizes.spread(passthrough_df, join_keys).join(output_df, join_keys)


def _run_segment_stages(
    streams: Streams,
    segments_df: DataFrame,
    recurrence: Recurrence,
    n_segments: int,
    states: DataFrame | None,
    save: bool,
) -> DataFrame:
    spark = segments_df.sparkSession
    keys = streams.keys
    sizes = streams.sizes
    folder = create_scratch_folder(spark)
    states = states and states.where(sizes.is_long)
    tasks = min(sizes.tasks, sizes.n_long)
    for segment in range(n_segments):
        rows = segments_df.where(f"_segment = {segment}").drop("_segment")
        output_df = advance(
            rows, keys, recurrence, tasks, states, save=True, lane=sizes.lane
        )
        # Write rows with state to a separate partition so the next segment reads only those files.
        marked_df = derive(output_df, _hands_over="int(state IS NOT NULL)")
        marked_df.write.parquet(f"{folder}/{segment}", partitionBy="_hands_over")
        checkpoint_df = spark.read.schema(marked_df.schema).parquet(
            f"{folder}/{segment}"
        )
        states = checkpoint_df.where("_hands_over = 1").select(*keys, "state")

    result_df = spark.read.schema(output_df.schema).parquet(
        folder, recursiveFileLookup=True
    )
    if not save:
        return result_df.drop("state")
    with_max_seq_df = (
        Streams(keys, sizes, None, result_df).overall(_end="max(seq)").long
    )
    return derive(with_max_seq_df, state="if(seq = _end, state, NULL)").drop("_end")


def _to_serializable(value: Checkpointable | np.ndarray) -> object:
    return value.snapshot() if isinstance(value, Checkpointable) else value.tolist()


def _run_batches(
    recurrence: Recurrence,
    positions: Mapping[str, int],
    n_carried: int,
    added: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    processor = None
    for batch in filter(len, batches):
        slicers = {
            name: make_column_slicer(batch[position])
            for name, position in positions.items()
        }
        settings, saved_states, should_save = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("_settings", "_state", "_save")
        )
        chunks, states = [], [None] * len(batch)
        spans = list(pairwise(sorted({0, *np.flatnonzero(settings), len(batch)})))
        processors = (
            (
                recurrence.open(settings[start], saved_states[start])
                if settings[start]
                else processor
            )
            for start, _ in spans
        )
        inputs = zip(
            processors,
            (
                {name: slicer(*span) for name, slicer in slicers.items()}
                for span in spans
            ),
        )
        for (_, end), (processor, outputs) in zip(
            spans, recurrence.advance_all(inputs)
        ):
            chunks.append(outputs)
            if should_save[end - 1]:
                states[end - 1] = to_json(processor)
        result = batch.select(range(n_carried))
        for name in recurrence.outputs:
            column = _to_arrow(
                [chunk[name] for chunk in chunks], added.field(name).type
            )
            result = result.append_column(name, column)
        yield result.append_column("state", pa.array(states, pa.string()))


def make_column_slicer(column: pa.Array) -> Callable[[int, int], np.ndarray]:
    """Convert a column to NumPy once and return a function that slices it by row range.

    For list columns, all arrays within a stream must have the same length.
    """
    if not pa.types.is_list(column.type):
        values = column.to_numpy(zero_copy_only=False)
        return lambda start, end: values[start:end]
    values, offsets = (
        column.values.to_numpy(zero_copy_only=False),
        column.offsets.to_numpy(),
    )
    return lambda start, end: values[offsets[start] : offsets[end]].reshape(
        end - start, -1
    )


def _to_arrow(chunks: list[Sequence], dtype: pa.DataType) -> pa.Array:
    """Concatenate per-stream outputs into an Arrow array. Matrices become lists, with NaN as null."""
    if not isinstance(chunks[0], np.ndarray):
        return pa.array(list(chain.from_iterable(chunks)), dtype)
    values = np.concatenate([chunk.ravel() for chunk in chunks])
    widths = np.repeat(
        [chunk.shape[1] for chunk in chunks], [len(chunk) for chunk in chunks]
    )
    offsets = pa.array(np.append(0, widths.cumsum()), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.array(values, dtype.value_type, from_pandas=True)
    )
