"""Data preparation queries: read, order, encode, mask and scale records before scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gapwise.features import Features
from gapwise.functions.sql import array, cross_join_summary, derive
from gapwise.jobs.datasets import DEFAULT_MISSING_RATE, export_drift_data_set, load_csv
from gapwise.operators import encoding
from gapwise.operators.costs import COST_SCHEDULES, scheduled_cost
from gapwise.operators.drift import add_drifting_labels
from gapwise.operators.records import (
    EVENT_ORDER,
    STREAM_KEYS,
    clean_records,
    deduplicate_records,
    take_first_records,
    build_record_streams,
    unpivot_features,
    with_truth,
)
from gapwise.operators.sampling import mask_exact_fraction, prepend_warmup_row
from gapwise.operators.scaling import impute_running, scale_running
from gapwise.plans.cluster import pin, create_scratch_folder
from gapwise.plans.streams import order_streams, order_table
from gapwise.sources.csv import export_csv, profile_columns, read_export
from gapwise.sources.readings import (
    collect_feature_lists,
    explode_feature_positions,
    flatten_samples,
    get_labelled_samples,
    order_samples,
)
from gapwise.sources.store import publish_tables
from gapwise.sources.tables import (
    CSV_LAYOUT,
    CSV_LINES,
    FEATURES,
    INSTANCES,
    SPARSE_RECORDS,
    TRUE_VALUES,
    read_observed_and_provider,
)

TRIAL_RECORDS = 5000
ENCODED_COLUMNS = ("color", "shape")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV line into a typed record, or report why it was quarantined."""
    valid_df, quarantined_df = load_csv(
        CSV_LINES.read(spark, data_dir), CSV_LAYOUT, create_scratch_folder(spark)
    )
    lines_df = derive(valid_df, status="'ok'").unionByName(
        quarantined_df, allowMissingColumns=True
    )
    return lines_df.select("file_id", "line_no", "status", *CSV_LAYOUT.header)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all records and their per-stream sequence numbers through CSV without loss."""
    streams = order_streams(
        clean_records(INSTANCES.read(spark, data_dir), FEATURES),
        STREAM_KEYS,
        EVENT_ORDER,
    )
    records_df = streams.frame.selectExpr(
        "record_id", *STREAM_KEYS, "seq", "label", *FEATURES.names
    )
    output_dir = create_scratch_folder(spark)
    export_csv(records_df, output_dir)
    return read_export(spark, output_dir, records_df.schema)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the columns of each CSV file as target, numeric or categorical."""
    return profile_columns(CSV_LINES.read(spark, data_dir))


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert sparse samples to dense arrays with one element per feature in their dataset."""
    samples_df = get_labelled_samples(SPARSE_RECORDS.read(spark, data_dir))
    feature_lists_df = pin(collect_feature_lists(samples_df))
    publish_tables(
        create_scratch_folder(spark),
        features=explode_feature_positions(feature_lists_df),
    )
    return flatten_samples(
        order_samples(samples_df), feature_lists_df
    ).frame.selectExpr("sample_id", "dataset_id", "seq", "label", "numbers AS readings")


def feature_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dataset's feature costs under every cost schedule."""
    samples_df = get_labelled_samples(SPARSE_RECORDS.read(spark, data_dir))
    feature_idx = col("feature_idx")
    n_features = col("n_features")
    cost_columns = {
        f"cost_{name}": scheduled_cost(name, feature_idx, n_features).cast("double")
        for name in COST_SCHEDULES
    }
    costs_df = explode_feature_positions(collect_feature_lists(samples_df)).withColumns(
        cost_columns
    )
    return costs_df.select("dataset_id", "feature", "feature_idx", *cost_columns)


def instance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per labelled record and feature, with the per-stream sequence number."""
    records_df = build_record_streams(INSTANCES.read(spark, data_dir), FEATURES).frame
    return unpivot_features(
        records_df, FEATURES, ["record_id", *STREAM_KEYS, "seq", "label"]
    ).select(
        "record_id",
        "feature",
        *STREAM_KEYS,
        "seq",
        "label",
        "feature_idx",
        "num",
        "cat",
    )


def head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest records across all streams, for a trial run."""
    records_df = INSTANCES.read(spark, data_dir).select(
        *EVENT_ORDER, *STREAM_KEYS, "label"
    )
    return take_first_records(records_df, TRIAL_RECORDS).select(
        "record_id", "seq", *STREAM_KEYS, "label"
    )


def drift_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the first half of the provider table by ``x`` and the second half by ``color``."""
    provider_df = TRUE_VALUES.read(spark, data_dir).select(
        "record_id", "ready_ts", "x", "color"
    )
    ordered_table = order_table(provider_df, ["ready_ts", "record_id"])
    midpoint = ordered_table.sizes.longest // 2
    return add_drifting_labels(ordered_table.frame, midpoint).selectExpr(
        "record_id", "seq", f"if(seq < {midpoint}, 'x', 'color') AS driver", "label"
    )


def drift_dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a concept drift dataset sized to the distinct record count as CSV and read it back."""
    n_records = INSTANCES.read(spark, data_dir).select("record_id").distinct().count()
    return export_drift_data_set(
        spark, n_records, n_records // 2, create_scratch_folder(spark)
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode color and shape, with and without each column's first level."""
    records_df = INSTANCES.read(spark, data_dir).select("record_id", *ENCODED_COLUMNS)
    vocabulary_df = pin(encoding.build_vocabulary(records_df, ENCODED_COLUMNS))
    dummy_names_df = vocabulary_df.selectExpr(
        f"posexplode({encoding.DUMMY_NAMES}) AS (position, name)"
    )
    publish_tables(create_scratch_folder(spark), dummies=dummy_names_df)
    encoded_df = encoding.one_hot_encode(
        cross_join_summary(records_df.distinct(), vocabulary_df), ENCODED_COLUMNS
    )
    return encoded_df.select("record_id", "dummies", "dummies_drop_first")


def level_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality (one-hot width) of each categorical feature per stream."""
    records_df = INSTANCES.read(spark, data_dir)
    return encoding.estimate_level_counts(records_df, FEATURES.categorical, STREAM_KEYS)


def inject_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly mask exactly a quarter of each feature's values in the provider table."""
    records_df = clean_records(TRUE_VALUES.read(spark, data_dir), FEATURES)
    masked_df = mask_exact_fraction(records_df, FEATURES, DEFAULT_MISSING_RATE)
    return masked_df.selectExpr("record_id", "masked", *FEATURES.names)


def burn_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepend a warm-up copy of one record to each stream, filling its nulls from the provider."""
    observed_df, provider_df = read_observed_and_provider(spark, data_dir)
    fill_exprs = dict(zip(FEATURES.names, FEATURES.each("coalesce({value}, {truth})")))
    streams = prepend_warmup_row(
        build_record_streams(observed_df, FEATURES, provider_df),
        "record_id",
        fill_exprs,
    )
    return streams.frame.selectExpr(
        *STREAM_KEYS, "seq AS step", "is_copy", "record_id", "label", *FEATURES.names
    )


def missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each record's missing and known features, and flag complete records."""
    return deduplicate_records(INSTANCES.read(spark, data_dir), FEATURES).selectExpr(
        "record_id",
        *STREAM_KEYS,
        f"{FEATURES.names_where('{value} IS NULL')} AS missing",
        f"{FEATURES.names_where('{value} IS NOT NULL')} AS known",
        f"NOT array_contains({FEATURES.gaps}, true) AS complete",
    )


def align_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join records to the provider and count missing, fillable and conflicting values in each."""
    observed_df, provider_df = read_observed_and_provider(spark, data_dir)
    return with_truth(
        deduplicate_records(observed_df, FEATURES), provider_df, FEATURES
    ).selectExpr(
        "record_id",
        *STREAM_KEYS,
        "has_truth IS NOT NULL AS has_truth",
        f"{FEATURES.count_where('{value} IS NULL')} AS n_missing",
        f"{FEATURES.count_where('{value} IS NULL AND {truth} IS NOT NULL')} AS n_buyable",
        f"{FEATURES.count_where('{value} != {truth}')} AS n_conflicts",
    )


def running_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale observed and true numeric values by each stream's running observed range."""
    observed_df, provider_df = read_observed_and_provider(spark, data_dir)
    streams = build_record_streams(observed_df, FEATURES, provider_df, pair=with_truth)
    return scale_running(streams, FEATURES.numeric, truth=True).frame.selectExpr(
        "record_id",
        *STREAM_KEYS,
        "seq",
        *FEATURES.numeric,
        *Features(FEATURES.numeric).each("{truth}"),
        *FEATURES.categorical,
    )


def feature_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector per record: scaled numeric values, then unscaled one-hot values."""
    observed_df = INSTANCES.read(spark, data_dir)
    scaled_df = scale_running(
        build_record_streams(observed_df, FEATURES), FEATURES.numeric
    ).frame
    vector_expr = (
        f"{array(FEATURES.numeric, 'double')} || cast(dummies AS array<double>)"
    )
    encoded_df = encoding.one_hot_encode(
        cross_join_summary(
            scaled_df, encoding.build_vocabulary(observed_df, ENCODED_COLUMNS)
        ),
        ENCODED_COLUMNS,
    )
    return encoded_df.selectExpr(
        "record_id", *STREAM_KEYS, "seq", "label", f"{vector_expr} AS features"
    )


def running_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the mean of earlier values in the same stream."""
    streams = build_record_streams(
        INSTANCES.read(spark, data_dir), Features(FEATURES.numeric)
    )
    return impute_running(streams, FEATURES.numeric).frame.selectExpr(
        "record_id", *STREAM_KEYS, "seq", *FEATURES.numeric, "n_imputed"
    )
