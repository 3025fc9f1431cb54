"""Sparse samples, stored as lists of named readings instead of columns.

A table of samples has ``sample_id``, ``dataset_id``, ``event_ts``, ``label`` and ``entries``.
Feature names are stored as data, never as column names, so any name is allowed, even ``label``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from gapwise.functions.numbers import finite_or_null
from gapwise.functions.sql import (
    aggregate,
    enforce_max_group_size,
    derive,
    evaluate_once,
    struct,
)
from gapwise.plans.streams import Streams, order_streams

DATASET_KEYS = ["dataset_id"]
MAX_FEATURES = 1_000_000

_REQUIRED_COLUMNS = ("sample_id", "dataset_id", "event_ts", "label", "entries")


def get_labelled_samples(samples: DataFrame) -> DataFrame:
    """Validate the schema, then drop unlabelled samples and entries with a null feature name.

    ``entries`` is an array of ``(feature, reading)`` structs or a map from name to reading.
    """
    missing_columns = [
        name for name in _REQUIRED_COLUMNS if name not in samples.columns
    ]
    if missing_columns:
        raise ValueError(f"samples need the columns {', '.join(missing_columns)}")
    data_type = samples.schema["entries"].dataType
    if not _is_named_readings_type(data_type):
        raise ValueError(
            f"entries must be named numeric readings, not {data_type.simpleString()}"
        )
    entries = "entries"
    if isinstance(data_type, MapType):
        entries = "cast(map_entries(entries) AS array<struct<feature: string, reading: double>>)"
    return samples.where("label IS NOT NULL").selectExpr(
        *_REQUIRED_COLUMNS[:3],
        "string(label) AS label",
        f"coalesce(filter({entries}, e -> e.feature IS NOT NULL), array()) AS entries",
    )


def collect_feature_lists(
    samples: DataFrame, max_features: int = MAX_FEATURES
) -> DataFrame:
    """Collect each dataset's ``features``, in order of first appearance.

    They are held in one array, so exceeding ``max_features`` fails the job instead of truncating.
    """
    occurrences = samples.selectExpr(
        "dataset_id",
        "event_ts",
        "sample_id",
        "posexplode(entries.feature) AS (place, feature)",
    )
    first_seen = aggregate(
        occurrences,
        [*DATASET_KEYS, "feature"],
        debut="min(struct(event_ts, sample_id, place))",
    )
    error_message = (
        f"concat('data set ', dataset_id, ' has over {max_features} features')"
    )
    features = "sort_array(collect_list(struct(debut, feature))).feature"
    return aggregate(
        enforce_max_group_size(first_seen, max_features, DATASET_KEYS, error_message),
        DATASET_KEYS,
        features=features,
    )


def explode_feature_positions(feature_lists: DataFrame) -> DataFrame:
    """Explode `collect_feature_lists` output to one row per dataset and feature."""
    return feature_lists.selectExpr(
        *DATASET_KEYS,
        "posexplode(features) AS (feature_idx, feature)",
        "size(features) AS n_features",
    )


def order_samples(samples: DataFrame) -> Streams:
    """Deduplicate each dataset's samples and order them by event time."""
    return order_streams(samples, DATASET_KEYS, ["event_ts", "sample_id"])


def flatten_samples(samples: Streams, feature_lists: DataFrame) -> Streams:
    """Convert each sample to a dense ``numbers`` array with one slot per feature of its dataset."""
    dense = samples.join(feature_lists).transform(
        with_slots, "coalesce(features, array())"
    )
    return dense.select("sample_id", "label", "numbers")


def with_slots(samples: DataFrame, names: str) -> DataFrame:
    """Add a dense ``numbers`` array with one slot per name in the SQL array ``names``.

    ``names`` must include every feature in use. Only a sample's own entries are looked up; the gaps
    between them are filled with runs of nulls. For duplicate names, the last entry is used.
    """
    entry = struct(
        {
            "place": f"int(array_position({names}, e.feature))",
            "age": "-i",
            "value": finite_or_null("double(e.reading)"),
        }
    )
    gap_size = "(e.place - nvl(get(_placed, i - 1).place, 0) - 1)"
    padded_value = f"if({gap_size} < 0, array(), array_repeat(double(NULL), {gap_size}) || array(e.value))"
    trailing_nulls = (
        f"array_repeat(double(NULL), size({names}) - nvl(array_max(_placed.place), 0))"
    )
    indexed = derive(
        samples, _placed=f"sort_array(transform(entries, (e, i) -> {entry}))"
    )
    numbers = (
        f"flatten(transform(_placed, (e, i) -> {padded_value})) || {trailing_nulls}"
    )
    return derive(indexed, numbers=numbers).drop("_placed")


def deduplicate_readings(samples: DataFrame) -> DataFrame:
    """Deduplicate samples and keep only each feature's last entry, if its reading is finite."""
    is_last = "array_position(_latest_first, e.feature) = size(entries) - i"
    valid_entries = f"filter(entries, (e, i) -> {finite_or_null('e.reading')} IS NOT NULL AND {is_last})"
    deduplicated = samples.dropDuplicates(["sample_id"])
    with_names = derive(
        deduplicated, _latest_first=evaluate_once("reverse(entries.feature)")
    )
    return derive(with_names, entries=valid_entries).drop("_latest_first")


def explode_readings(samples: DataFrame) -> DataFrame:
    """Explode deduplicated samples to one row per valid reading, with its value in ``num``."""
    return deduplicate_readings(samples).selectExpr(
        *DATASET_KEYS,
        "label",
        "inline_outer(entries) AS (feature, num)",
        "string(NULL) AS cat",
    )


def _is_named_readings_type(data_type: DataType) -> bool:
    name_type = reading_type = None
    if isinstance(data_type, MapType):
        name_type = data_type.keyType
        reading_type = data_type.valueType
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        if data_type.elementType.names == ["feature", "reading"]:
            name_type, reading_type = (
                field.dataType for field in data_type.elementType
            )
    return isinstance(name_type, StringType) and isinstance(reading_type, NumericType)
