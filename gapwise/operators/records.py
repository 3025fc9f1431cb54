"""Clean, deduplicate and order raw records, and convert between record formats.

A record has one column per feature. Aggregations use *cells*, a long format with one row per record
and feature. Learners use *packed* records, which store features in the ``numbers`` and ``levels``
arrays so that streams with different features can share a job.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from gapwise.features import RECORD_COLUMNS, Features, true_column
from gapwise.functions.numbers import finite_or_null
from gapwise.functions.sql import array, derive, comma_separated, quoted, text
from gapwise.plans.cluster import pin
from gapwise.plans.streams import Streams, order_streams

STREAM_KEYS = ("stream_id",)
EVENT_ORDER = ("event_ts", "record_id")
IS_LABELLED = "label IS NOT NULL"
IS_UNLABELLED = "label IS NULL"
TEXT_LABEL = "string(label) AS label"

PACKED_INPUTS = {"label": "label", "numbers": "numbers", "levels": "levels"}
PACKED_WIDTHS = {"n_numeric": "size(numbers)", "n_categorical": "size(levels)"}
PACKED_MISSING_MASK = (
    "concat(transform(numbers, v -> v IS NULL), transform(levels, v -> v IS NULL))"
)


def clean_records(records: DataFrame, features: Features) -> DataFrame:
    """Map features to their internal columns and replace NaN and infinite values with null."""
    records = features.shield(records)
    float_columns = [
        field.name
        for field in records.schema
        if field.name in features.numeric
        and isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return derive(
        records, **{name: finite_or_null(quoted(name)) for name in float_columns}
    )


def deduplicate_records(records: DataFrame, features: Features) -> DataFrame:
    """Return one cleaned row per ``record_id``, deduplicating map-side before the shuffle."""
    return clean_records(records.dropDuplicates(["record_id"]), features)


def validate_provider_schema(
    records: DataFrame, provider: DataFrame, features: Features
) -> None:
    """Raise ValueError if the provider's feature columns or types do not match the records."""
    records, provider = features.shield(records), features.shield(provider)
    expected = {name: dtype for name, dtype in records.dtypes if name in features.names}
    actual = {
        name: dtype for name, dtype in provider.dtypes if name not in RECORD_COLUMNS
    }
    mismatches = [
        f"{name} is {actual.get(name, 'absent')}, expected {expected.get(name, 'absent')}"
        for name in expected | actual
        if actual.get(name) != expected.get(name)
    ]
    if mismatches:
        raise ValueError(f"the provider table does not match: {'; '.join(mismatches)}")


def to_truth_columns(
    provider: DataFrame, features: Features, *extra_columns: str
) -> DataFrame:
    """Select cleaned provider values as ``true_<feature>`` columns, with a ``has_truth`` flag."""
    return clean_records(provider, features).selectExpr(
        "record_id",
        *extra_columns,
        "true AS has_truth",
        *features.each("{value} AS {truth}"),
    )


def with_truth(
    records: DataFrame, provider: DataFrame, features: Features
) -> DataFrame:
    """Left join the provider's values on ``record_id``; unmatched records get nulls."""
    validate_provider_schema(records, provider, features)
    return records.join(to_truth_columns(provider, features), "record_id", "left")


def with_offers(
    records: DataFrame, provider: DataFrame, features: Features
) -> DataFrame:
    """Like `with_truth`, but keep only purchasable values: those a cleaned record is missing."""
    offer_exprs = features.each("if({value} IS NULL, {truth}, NULL)")
    joined_df = with_truth(records, provider, features).drop("has_truth")
    return derive(joined_df, **dict(zip(map(true_column, features.names), offer_exprs)))


def build_record_streams(
    records: DataFrame,
    features: Features,
    provider: DataFrame | None = None,
    keys: Sequence[str] = STREAM_KEYS,
    pair: Callable[[DataFrame, DataFrame, Features], DataFrame] = with_offers,
    condition: str = IS_LABELLED,
) -> Streams:
    """Filter, clean and deduplicate records into event-ordered streams.

    If a provider is given, its values are joined using ``pair``.
    """
    columns = map(quoted, [*keys, *EVENT_ORDER, "label", *features.names])
    cleaned_df = clean_records(records.where(condition), features).selectExpr(*columns)
    if provider is None:
        return order_streams(cleaned_df, keys, EVENT_ORDER)
    validate_provider_schema(records, provider, features)
    return order_streams(
        cleaned_df,
        keys,
        EVENT_ORDER,
        lambda df: pair(df, provider, features),
        ["record_id"],
    )


def take_first_records(
    records: DataFrame, n: int, order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return the table's first ``n`` distinct records, numbered by ``seq``, for a trial run.

    The first ``2 * n`` rows almost always contain enough distinct records. The full table is
    shuffled only if they do not.
    """
    head_df = pin(records.orderBy(*order).limit(2 * n).dropDuplicates(list(order)))
    distinct_df = (
        head_df if head_df.count() >= n else records.dropDuplicates(list(order))
    )
    first_n_df = distinct_df.orderBy(*order).limit(n)
    return derive(
        first_n_df, seq=f"row_number() OVER (ORDER BY {comma_separated(order)}) - 1L"
    )


def unpivot_features(
    records: DataFrame, features: Features, id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot features into rows of ``feature_idx``, ``feature``, and ``num`` or ``cat``."""
    values = [f"double({quoted(name)}), string(NULL)" for name in features.numeric]
    values += [f"double(NULL), string({quoted(name)})" for name in features.categorical]
    cells = [
        f"{i}, {text(name)}, {values[i]}" for i, name in enumerate(features.own_names)
    ]
    return records.selectExpr(
        *id_cols,
        f"stack({len(cells)}, {', '.join(cells)}) AS (feature_idx, feature, num, cat)",
    )


def pack_features_sql(features: Features, truth: bool = False) -> list[str]:
    """Build SQL for ``label``, ``numbers`` and ``levels``, and optionally the ``true_`` arrays."""
    columns = [TEXT_LABEL]
    for name_fn in (str, true_column) if truth else (str,):
        numbers = [f"double({quoted(name_fn(name))})" for name in features.numeric]
        levels = [f"string({quoted(name_fn(name))})" for name in features.categorical]
        columns.append(f"{array(numbers, 'double')} AS {name_fn('numbers')}")
        columns.append(f"{array(levels, 'string')} AS {name_fn('levels')}")
    return columns


def get_packed_widths(features: Features) -> dict[str, int]:
    """Return the length of each `pack_features_sql` array, including the ``true_`` arrays."""
    widths = {"numbers": len(features.numeric), "levels": len(features.categorical)}
    return widths | {true_column(name): width for name, width in widths.items()}


def unpack_features_sql(features: Features) -> dict[str, str]:
    """Build SQL to extract each feature of a packed record as a double or string."""
    numeric_exprs = {name: f"numbers[{i}]" for i, name in enumerate(features.numeric)}
    return numeric_exprs | {
        name: f"levels[{i}]" for i, name in enumerate(features.categorical)
    }


def missing_count_sql(features: Features) -> str:
    """Build SQL to count a packed record's missing values, avoiding lambdas to allow codegen."""
    return (
        " + ".join(
            f"int({value} IS NULL)" for value in unpack_features_sql(features).values()
        )
        or "0"
    )


def replace_cells_sql(
    positions: str, numeric_sql: str, level_sql: str
) -> dict[str, str]:
    """Build SQL to replace values in ``numbers`` and ``levels`` at the given feature positions.

    The replacement expressions can reference ``i``, the index within each array.
    """
    numbers_lambda = f"(v, i) -> if(array_contains({positions}, i), {numeric_sql}, v)"
    levels_lambda = (
        f"(v, i) -> if(array_contains({positions}, size(numbers) + i), {level_sql}, v)"
    )
    return {
        name: f"if(size({positions}) > 0, transform({name}, {lambda_sql}), {name})"
        for name, lambda_sql in (("numbers", numbers_lambda), ("levels", levels_lambda))
    }
