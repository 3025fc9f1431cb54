"""One-hot encoding with a global or per-dataset vocabulary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gapwise.features import Features
from gapwise.functions.sql import (
    aggregate,
    array,
    enforce_max_group_size,
    derive,
    quoted,
)
from gapwise.operators.records import unpivot_features

MAX_LEVELS = 100_000
# A sketch of 2^13 hashes is exact up to that cardinality and has about 1% error above it.
_SKETCH_BITS = 13

DUMMY_NAMES = "transform(vocabulary, dummy -> concat(dummy.feature, '_', dummy.cat))"


def build_vocabulary(
    records: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Build each group's ``vocabulary``: one entry per dummy, sorted by column, then code point.

    An encoded record has an element for every level, so the job fails if a column has more than
    ``max_levels`` levels. Levels are never dropped.
    """
    return build_vocabulary_from_cells(
        _unpivot_categoricals(records, columns, by), by, max_levels
    )


def build_vocabulary_from_cells(
    cells: DataFrame, by: Sequence[str], max_levels: int
) -> DataFrame:
    """Like `build_vocabulary`, from rows of ``feature_idx``, ``feature`` and non-null ``cat``."""
    error_message = f"concat(feature, ' has over {max_levels} levels to encode')"
    validated = enforce_max_group_size(
        cells.distinct(), max_levels, [*by, "feature_idx"], error_message
    )
    entries = "sort_array(collect_list(struct(feature_idx, feature, cat)))"
    return aggregate(validated, by, vocabulary=entries)


def dummies_sql(levels: str) -> str:
    """Return SQL that one-hot encodes an array of levels using the row's ``vocabulary``."""
    indicator = f"dummy -> tinyint({levels}[dummy.feature_idx] <=> dummy.cat)"
    return f"coalesce(transform(vocabulary, {indicator}), array())"


def one_hot_encode(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode ``columns``, replacing ``vocabulary`` with ``dummies`` and ``dummies_drop_first``.

    A null value is encoded as zeros for all the dummies of its column.
    """
    values = array((f"string({quoted(name)})" for name in columns), "string")
    is_not_first_level = (
        "get(vocabulary, i - 1).feature_idx <=> vocabulary[i].feature_idx"
    )
    encoded = derive(records, dummies=dummies_sql(values))
    return derive(
        encoded,
        dummies_drop_first=f"filter(dummies, (dummy, i) -> {is_not_first_level})",
    ).drop("vocabulary")


def estimate_level_counts(
    records: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Estimate each column's cardinality as ``n_levels``, without shuffling its distinct values.

    A theta sketch keeps the smallest hashes, so neither row order nor duplicates affect it. Levels
    are hashed first because the sketch would skip the empty string.
    """
    estimate = f"theta_sketch_estimate(theta_sketch_agg(xxhash64(cat), {_SKETCH_BITS}))"
    return aggregate(
        _unpivot_categoricals(records, columns, by), [*by, "feature"], n_levels=estimate
    )


def _unpivot_categoricals(
    records: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    return unpivot_features(records, Features(categorical=tuple(columns)), by).where(
        "cat IS NOT NULL"
    )
