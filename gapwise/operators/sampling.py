"""Exact random sampling, masking and warm-up row selection without sorting entire groups."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from gapwise.features import Features
from gapwise.functions.draws import DEFAULT_SEED, seeded_hash, to_unit_interval, uniform
from gapwise.functions.money import Amount, from_micros, to_micros
from gapwise.functions.sql import (
    aggregate,
    array,
    cross_join_summary,
    derive,
    comma_separated,
    quoted,
)
from gapwise.plans.cluster import pin
from gapwise.plans.streams import RunningAggregate, Streams

# Expected rank of a row's `draw` value among `n` rows. Near rank `quota`, the probability that the
# actual rank differs by more than the margin is below 1e-15.
_EXPECTED_RANK = f"{to_unit_interval('draw')} * n"
_RANK_MARGIN = "(12 * sqrt(quota) + 60)"


def share(rate: Amount) -> str:
    """Format a rate in [0, 1] as an exact SQL decimal literal, so that 29% of 100 rows is 29."""
    if not 0 <= to_micros(rate) <= to_micros(1):
        raise ValueError(f"a rate must be between 0 and 1, not {rate}")
    return f"{from_micros(to_micros(rate)):f}"


def compute_sampling_cutoffs(draws_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``quota``-th smallest ``draw`` in each group of ``n`` rows as ``cutoff``.

    Draws are uniform, so the cutoff lies in a narrow interval around its expected value (Meng,
    2013). Draws below the interval are only counted, map-side. Only those inside it are ranked, on
    the order of ``sqrt(quota)`` rows. The job fails if the cutoff falls outside the interval.
    """
    candidates_df = draws_df.where(
        f"quota > 0 AND {_EXPECTED_RANK} <= quota + {_RANK_MARGIN}"
    )
    counts_df = aggregate(
        derive(
            candidates_df,
            cutoff=f"if({_EXPECTED_RANK} < quota - {_RANK_MARGIN}, NULL, draw)",
        ),
        [*keys, "quota", "cutoff"],
        n="count(*)",
    )
    ranked_df = derive(
        counts_df, rank=RunningAggregate("sum", "n").over(keys, ["cutoff"])
    )
    error_sql = "raise_error('the draws are not uniform: ids repeat within a group')"
    return aggregate(
        ranked_df,
        keys,
        cutoff=f"coalesce(max(if(rank = quota, cutoff, NULL)), {error_sql})",
    )


def sample_exact_size(
    rows: DataFrame,
    keys: Sequence[str],
    identity: str,
    size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Uniformly sample up to ``size`` rows per group, adding the original group size as ``n``.

    Only the rows with the smallest draws, slightly more than ``size``, are shuffled and ranked.
    """
    # Materialize the counts so Spark knows their size when deciding whether to broadcast them.
    counted_df = rows.join(pin(aggregate(rows, keys, n="count(*)")), list(keys))
    draws_df = derive(
        counted_df, draw=seeded_hash(seed, "sample", *keys, identity), quota=str(size)
    )
    # Rebalance so the window does not rely on the join's partitioning, which would prevent Spark
    # from splitting skewed groups in the join.
    candidates_df = draws_df.where(f"{_EXPECTED_RANK} <= quota + {_RANK_MARGIN}").hint(
        "rebalance"
    )
    ranked_df = derive(
        candidates_df,
        rank=f"row_number() OVER (PARTITION BY {comma_separated(keys)} ORDER BY draw)",
    )
    return ranked_df.where("rank <= quota").drop("draw", "quota", "rank")


def compute_mask_cutoffs(
    rows: DataFrame,
    keys: Sequence[str],
    identity: str,
    n_features: int | str,
    rate: str,
    seed: int | str = DEFAULT_SEED,
) -> DataFrame:
    """Compute per-group cutoffs for `with_mask` to select ``floor(n * rate)`` rows per feature.

    Rows must have the group size in column ``n``. ``n_features``, ``rate`` and ``seed`` may be SQL
    expressions that are constant within a group.
    """
    cells_df = rows.selectExpr(
        *keys,
        identity,
        "n",
        f"bigint(floor(n * {rate})) AS quota",
        f"posexplode(array_repeat(0, {n_features})) AS (i, unused)",
    )
    cutoffs_df = compute_sampling_cutoffs(
        derive(cells_df, draw=seeded_hash(seed, "mask", "i", identity)), [*keys, "i"]
    )
    return aggregate(
        cutoffs_df, keys, cutoffs="sort_array(collect_list(struct(i, cutoff))).cutoff"
    )


def with_mask(
    rows: DataFrame, identity: str, seed: int | str = DEFAULT_SEED
) -> DataFrame:
    """Replace the `compute_mask_cutoffs` output with ``masked``, the feature positions to mask."""
    lambda_sql = f"(cutoff, i) -> if({seeded_hash(seed, 'mask', 'i', identity)} <= cutoff, i, NULL)"
    masked_sql = f"coalesce(array_compact(transform(cutoffs, {lambda_sql})), array())"
    return derive(rows, masked=masked_sql).drop("cutoffs")


def mask_exact_fraction(
    records: DataFrame, features: Features, rate: Amount, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set exactly ``floor(n * rate)`` values of each feature to null.

    The ``masked`` column lists the names of each row's masked features.
    """
    counted_df = cross_join_summary(records, aggregate(records, (), n="count(*)"))
    cutoffs_df = compute_mask_cutoffs(
        counted_df, (), "record_id", len(features.names), share(rate), seed
    )
    return _apply_mask(
        with_mask(cross_join_summary(records, cutoffs_df), "record_id", seed), features
    )


def mask_with_probability(
    records: DataFrame, features: Features, rate: Amount, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Mask each value with probability ``rate``. Needs no row count, so it supports streaming."""
    is_masked = f"{uniform(seed, 'mask', '{position}', 'record_id')} < {share(rate)}"
    masked_sql = f"array_compact({array(features.each(f'if({is_masked}, {{position}}, NULL)'), 'int')})"
    return _apply_mask(derive(records, masked=masked_sql), features)


def prepend_warmup_row(
    streams: Streams,
    identity: str,
    overrides: Mapping[str, str],
    seed: int | str = DEFAULT_SEED,
) -> Streams:
    """Prepend a copy of a random row to each stream so its features have merits from the start.

    On the copy, ``is_copy`` is true and columns take the SQL values in ``overrides``. On all rows,
    ``copied`` holds the ID of the source row.
    """
    sampled = streams.overall(
        copied=f"min_by({identity}, {seeded_hash(seed, 'burn-in', identity)})"
    )
    is_copy_sql = f"explode(if({identity} = copied, array(true, false), array(false)))"
    extended = sampled.derive(is_copy=is_copy_sql).derive(
        seq="if(is_copy, 0, seq + 1)",
        **{
            name: f"if(is_copy, {value}, {quoted(name)})"
            for name, value in overrides.items()
        },
    )
    return replace(
        extended, sizes=replace(streams.sizes, longest=streams.sizes.longest + 1)
    )


def _apply_mask(records: DataFrame, features: Features) -> DataFrame:
    mask_exprs = features.each("if(array_contains(masked, {position}), NULL, {value})")
    return derive(
        records,
        **dict(zip(features.names, mask_exprs)),
        masked=features.named("masked"),
    )
