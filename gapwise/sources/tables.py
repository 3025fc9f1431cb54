"""The input tables and their schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gapwise.features import Features
from gapwise.sources.csv import CsvLayout

_FEATURE_SCHEMA = (
    "x double, y double, mass double, tilt double, pores int,"
    " color string, shape string, maker string"
)


@dataclass(frozen=True)
class InputTable:
    """A Parquet table stored as ``<name>.parquet`` in a data folder."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")


INSTANCES = InputTable(
    "instances",
    "record_id bigint, stream_id bigint, event_ts timestamp_ntz, arrived_ts timestamp_ntz,"
    f" label string, {_FEATURE_SCHEMA}",
)
TRUE_VALUES = InputTable(
    "true_values", f"record_id bigint, ready_ts timestamp_ntz, {_FEATURE_SCHEMA}"
)
FEATURE_PRICES = InputTable("feature_prices", "feature string, cost decimal(18,6)")
STREAM_SETTINGS = InputTable(
    "stream_settings",
    "stream_id bigint, strategy string, k int, window_size int, cost_strategy string,"
    " budget_policy string, budget_rate decimal(18,6)",
)
CSV_LINES = InputTable("csv_lines", "file_id bigint, line_no bigint, line_text string")
SPARSE_RECORDS = InputTable(
    "sparse_records",
    "sample_id bigint, dataset_id bigint, event_ts timestamp_ntz, label string,"
    " entries array<struct<feature: string, reading: double>>",
)
REQUEST_LOG = InputTable(
    "request_log",
    "entry_id bigint, stream_id bigint, event_ts timestamp_ntz, arrived_ts timestamp_ntz,"
    " gain double, cost decimal(18,6)",
)
PREDICTION_LOG = InputTable(
    "prediction_log",
    "prediction_id bigint, stream_id bigint, model_name string, event_ts timestamp_ntz,"
    " label string, predicted string",
)
EMBEDDINGS = InputTable(
    "embeddings", "vec_id bigint, embedding array<float>, label int"
)

FEATURES = Features(("x", "y", "mass", "tilt", "pores"), ("color", "shape", "maker"))
CSV_LAYOUT = CsvLayout(
    ("x", "y", "color", "shape", "label"), numeric=("x", "y"), target="label"
)


def read_observed_and_provider(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the observed records and the true feature values available for acquisition."""
    return INSTANCES.read(spark, data_dir), TRUE_VALUES.read(spark, data_dir)
