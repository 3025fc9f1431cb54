"""Class separation scores for features, aggregated from cells (one row per record and feature).

The score is the average Euclidean distance, ``aed``, summed over unordered pairs of classes:

* numeric: the square root of the summed squared differences between the class means;
* categorical: the sum of the L1 distances between the classes' relative level frequencies, each
  divided by the number of distinct levels in the two classes.

Only classes with a non-null value are included, and a single class scores 0. ``by`` always lists
the non-null columns that identify a scored feature, such as the stream key and the feature name.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from gapwise.features import Features
from gapwise.functions.numbers import quantize_score, safe_divide
from gapwise.functions.sql import aggregate, derive, comma_separated, quoted
from gapwise.operators.costs import with_merit
from gapwise.operators.records import IS_LABELLED, clean_records, unpivot_features
from gapwise.plans.cluster import look_up

FEATURE_KEYS = ("feature_idx", "feature")
IS_PRESENT = "(num IS NOT NULL OR cat IS NOT NULL)"
# The pairwise squared differences of C means sum to C^2 times their population variance.
MEAN_DISTANCE = "count(*) * stddev_pop(mean)"

ScoreFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def get_labelled_cells(
    records: DataFrame, features: Features, keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate labelled records and unpivot them into cells, including missing values."""
    id_cols = ["record_id", *keep, "label"]
    labelled_df = records.where(IS_LABELLED).selectExpr(
        *id_cols, *features.each("{value}")
    )
    return unpivot_features(
        clean_records(labelled_df, features).distinct(), features, id_cols
    )


def compute_class_statistics(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate numeric features by class, and categorical ones by class and level (``cat``)."""
    keys_not_null = " AND ".join(
        f"{quoted(name)} IS NOT NULL" for name in [*by, "label"]
    )
    return aggregate(
        cells.where(f"{IS_PRESENT} AND {keys_not_null}"),
        [*by, "label", "cat"],
        n="count(*)",
        mean="avg(num)",
        low="min(num)",
        high="max(num)",
    )


def add_level_frequencies(stats_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each level's relative frequency in its class (``share``) and the class's ``n_levels``."""
    levels_df = stats_df.where("cat IS NOT NULL")
    # Every level has a matching class. The left join stops Spark from broadcasting the levels side.
    joined_df = look_up(
        levels_df, _compute_class_sizes(levels_df, by), [*by, "label"], "left"
    )
    return derive(joined_df, share="n / n_values")


def compute_numeric_separation(
    stats_df: DataFrame, by: Sequence[str], scaled: bool
) -> DataFrame:
    """Score numeric features in their original units, or min-max scaled if ``scaled`` is set."""
    window = f"OVER (PARTITION BY {comma_separated(by)})" if by else "OVER ()"
    value_range = f"max(high) {window} - min(low) {window}"
    # Divide the means by the range before squaring so that extreme values do not overflow.
    return aggregate(
        derive(
            stats_df.where("cat IS NULL"),
            mean=safe_divide("mean", value_range),
            span=value_range,
        ),
        by,
        n_classes="int(count(*))",
        n_values="sum(n)",
        aed=MEAN_DISTANCE if scaled else f"{MEAN_DISTANCE} * max(span)",
    )


def compute_categorical_separation(stats_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Score categorical features from their level counts per class.

    Two classes with disjoint levels have an L1 distance of 2, so their term depends only on the
    number of levels in each. All pairs are first summed as if disjoint, using a histogram of those
    cardinalities. Only classes that share a level are then joined to correct their term.
    """
    histogram_df = aggregate(
        _compute_class_sizes(stats_df.where("cat IS NOT NULL"), by),
        [*by, "n_levels"],
        n_classes="count(*)",
        n_values="sum(n_values)",
    )
    totals_df = aggregate(
        histogram_df.unionByName(
            _compute_overlap_corrections(stats_df, by), allowMissingColumns=True
        ),
        by,
        bars="collect_list(if(n_levels > 0, struct(n_levels, n_classes), NULL))",
        n_classes="int(sum(n_classes))",
        n_values="sum(n_values)",
        correction="coalesce(sum(correction), 0D)",
    )
    disjoint_score = """
        aggregate(bars, 0D, (total, a) -> total + aggregate(bars, 0D, (part, b) ->
            part + a.n_classes * (b.n_classes - int(a = b)) / (a.n_levels + b.n_levels)))"""
    return totals_df.selectExpr(
        *by,
        "n_classes",
        "n_values",
        f"greatest({disjoint_score} + correction, 0D) AS aed",
    )


def compute_separation(stats_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Score numeric and categorical features, min-max scaling numeric ones for comparability."""
    numeric_df = derive(
        compute_numeric_separation(stats_df, by, scaled=True), kind="'numeric'"
    )
    categorical_df = derive(
        compute_categorical_separation(stats_df, by), kind="'categorical'"
    )
    return numeric_df.unionByName(categorical_df)


def class_separation(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``score`` with `compute_separation`. This is the default `ScoreFunction`."""
    return derive(
        compute_separation(compute_class_statistics(cells, by), by), score="aed"
    )


def compute_table_merits(
    records: DataFrame,
    features: Features,
    prices: DataFrame,
    by: Sequence[str] = (),
    measure: ScoreFunction = class_separation,
) -> DataFrame:
    """Compute each feature's ``score`` and ``merit`` over the whole table, or grouped by ``by``.

    ``measure(cells, by)`` can be any function that aggregates cells into one ``score`` per group.
    """
    scores = measure(
        get_labelled_cells(records, features, by).where(IS_PRESENT),
        [*by, *FEATURE_KEYS],
    )
    return with_merit(scores, prices, "score")


def rank_features(
    scores: DataFrame, by: Sequence[str], score_col: str = "merit"
) -> DataFrame:
    """Add a 1-based rank (``place``), highest score first. Expects one row per group and feature."""
    partition = f"PARTITION BY {comma_separated(by)}" if by else ""
    order = f"ORDER BY {quantize_score(score_col)} DESC, feature_idx"
    return derive(scores, place=f"row_number() OVER ({partition} {order})")


def _compute_class_sizes(levels_df: DataFrame, by: Sequence[str]) -> DataFrame:
    # Both aggregates read `n`, so all consumers share a plan and Spark computes the counts once.
    return aggregate(
        levels_df, [*by, "label"], n_values="sum(n)", n_levels="count_if(n > 0)"
    )


def _compute_overlap_corrections(stats_df: DataFrame, by: Sequence[str]) -> DataFrame:
    frequencies_df = add_level_frequencies(stats_df, by)
    left_df, right_df = (
        frequencies_df.selectExpr(
            *by,
            "cat",
            f"label AS {side}",
            f"share AS {side}_share",
            f"n_levels AS {side}_levels",
        )
        for side in ("a", "b")
    )
    total_levels = "max(a_levels + b_levels)"
    l1_distance = "2 - 2 * sum(least(a_share, b_share))"
    return aggregate(
        left_df.join(right_df.hint("merge"), [*by, "cat"]).where("a < b"),
        [*by, "a", "b"],
        correction=f"({l1_distance}) / ({total_levels} - count(*)) - 2 / {total_levels}",
    ).drop("a", "b")
