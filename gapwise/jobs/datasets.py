"""Backtests on complete data sets: mask values, acquire them, then test and train a classifier."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from gapwise.features import Features
from gapwise.functions.draws import DEFAULT_SEED, seeded_hash
from gapwise.functions.money import Amount
from gapwise.functions.sql import aggregate, array, derive, text
from gapwise.jobs.backtest import Predictor, evaluate, store_history
from gapwise.jobs.experiments import outcomes
from gapwise.operators.acquisition import acquire
from gapwise.operators.costs import COST_SCHEDULES
from gapwise.operators.drift import generate_drifting_records
from gapwise.operators.encoding import (
    MAX_LEVELS,
    dummies_sql,
    build_vocabulary_from_cells,
)
from gapwise.operators.history import SNAPSHOT_INTERVAL, build_run_history
from gapwise.operators.records import (
    clean_records,
    pack_features_sql,
    replace_cells_sql,
)
from gapwise.operators.refitting import predict_tree
from gapwise.operators.sampling import (
    compute_mask_cutoffs,
    prepend_warmup_row,
    share,
    with_mask,
)
from gapwise.plans.cluster import look_up, pin
from gapwise.plans.streams import Streams, order_streams
from gapwise.policy import Policy
from gapwise.sources.csv import (
    CsvInference,
    CsvLayout,
    export_csv,
    build_file_layouts,
    parse_packed_lines,
    parse_lines,
    profile_columns,
    read_export,
)
from gapwise.sources.readings import (
    MAX_FEATURES,
    collect_feature_lists,
    flatten_samples,
    get_labelled_samples,
    order_samples,
)
from gapwise.sources.store import StoredTable, publish_tables

DEFAULT_MISSING_RATE = 0.25

_POSITION_COLUMNS = ("masked", "bought")


@dataclass(frozen=True)
class Trial:
    """Settings for backtesting a policy on a complete data set.

    Attributes:
        missing_rate: Exact fraction of each feature's values to mask.
        seed: Seed for choosing the masked cells and the record prepended as a warm-up row.
        max_records: Limit each data set to its first N records. Unlimited by default.
        encode: Whether to one-hot encode categorical features, so that each dummy variable is
            masked and acquired independently rather than as a single feature.
        max_levels: Maximum cardinality of an encoded column. Exceeding it fails the job, since
            each level takes an array element.
        max_features: Maximum number of feature names in a sample data set. Exceeding it also
            fails the job.
    """

    missing_rate: Amount = DEFAULT_MISSING_RATE
    seed: int = DEFAULT_SEED
    max_records: int | None = None
    encode: bool = True
    max_levels: int = MAX_LEVELS
    max_features: int = MAX_FEATURES

    def __post_init__(self):
        share(self.missing_rate)


@dataclass(frozen=True)
class DataSets:
    """Ordered data sets of packed ``rows``, where the ``identity`` column is the row key.

    ``names`` lists each data set's ``features`` and, optionally, their source ``columns``.
    ``layout`` names the columns of ``rows`` that tell a buyer how the features are packed.
    """

    rows: Streams
    identity: str
    names: DataFrame
    layout: tuple[str, ...] = ()


def load_csv(
    lines: DataFrame, layout: CsvLayout, output: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return the typed ``records`` and the ``quarantine`` table of rejected lines.

    The ``feature_kinds`` table reports which features are numeric and which are categorical.
    """
    feature_kinds = _build_feature_kinds(lines.sparkSession, layout.features)
    return _store_parsed_lines(
        parse_lines(lines, layout), output, feature_kinds=feature_kinds
    )


def load_csv_data_sets(
    lines: DataFrame,
    layout: CsvLayout | CsvInference,
    output: str,
    trial: Trial = Trial(),
) -> DataSets:
    """Load CSV files as `load_csv` does. Inferred layouts are written to the ``columns`` table."""
    if isinstance(layout, CsvLayout):
        features, (records, _) = layout.features, load_csv(lines, layout, output)
        file_ids = lines.where("line_no = 0").select("file_id").distinct()
        file_layouts = derive(
            file_ids, features=features.name_array, n_numeric=str(len(features.numeric))
        )
        records = records.selectExpr("file_id", "line_no", *pack_features_sql(features))
    else:
        columns = publish_tables(output, columns=profile_columns(lines, layout))[
            "columns"
        ].read()
        file_layouts = pin(build_file_layouts(columns))
        records, _ = _store_parsed_lines(
            parse_packed_lines(lines, file_layouts), output
        )
    return _build_data_sets(records, file_layouts, trial)


def load_table_data_sets(
    df: DataFrame, target: str, order_by: str, output: str, trial: Trial = Trial()
) -> DataSets:
    """Load a typed table as file 0, using its unique ``order_by`` column as ``line_no``.

    All other columns except ``target`` are features, as reported in the ``columns`` table.
    """
    spark = df.sparkSession
    positional_df = df.toDF(*map(str, range(len(df.columns))))
    label_col, order_col = (str(df.columns.index(name)) for name in (target, order_by))
    features = Features.of(positional_df, exclude=[label_col, order_col])
    kinds = {order_col: "ignored", label_col: "target"}
    kinds |= dict.fromkeys(features.categorical, "categorical")
    kinds |= dict.fromkeys(features.numeric, "numeric")
    column_metadata = [(0, i, name, kinds[str(i)]) for i, name in enumerate(df.columns)]
    schema = "file_id int, column_idx int, column_name string, kind string"
    columns = publish_tables(
        output, columns=spark.createDataFrame(column_metadata, schema)
    )["columns"].read()
    cleaned = clean_records(
        positional_df.withColumnsRenamed({label_col: "label", order_col: "line_no"}),
        features,
    )
    status_expr = (
        "if(label IS NULL, 'no_label', nvl2(line_no, 'ok', 'no_order')) AS status"
    )
    rows = cleaned.selectExpr(
        "0 AS file_id",
        "line_no",
        "'' AS line_text",
        status_expr,
        *pack_features_sql(features),
    )
    return _build_data_sets(
        _store_parsed_lines(rows, output)[0], build_file_layouts(columns), trial
    )


def load_sample_data_sets(samples: DataFrame, trial: Trial = Trial()) -> DataSets:
    """Flatten samples of named readings. Input with any other schema is rejected."""
    labelled = get_labelled_samples(samples)
    ordered = order_samples(labelled)
    if trial.max_records is not None:
        ordered = ordered.head(trial.max_records)
        labelled = ordered.frame
    feature_lists = pin(collect_feature_lists(labelled, trial.max_features))
    rows = flatten_samples(ordered, feature_lists).derive(levels=array([], "string"))
    return DataSets(rows, "sample_id", feature_lists)


def backtest_csv(
    lines: DataFrame,
    target: str | int | CsvInference | CsvLayout,
    output: str,
    trial: Trial = Trial(),
    policy: Policy = Policy(),
    predict: Predictor = predict_tree,
) -> DataFrame:
    """Backtest each CSV file independently, write the history, and return one row per record.

    ``target`` is the label column's name or index, or a full `CsvInference` or `CsvLayout`.
    """
    layout = CsvInference(target) if isinstance(target, (str, int)) else target
    return _run_backtest(
        load_csv_data_sets(lines, layout, output, trial), output, trial, policy, predict
    )


def backtest_table(
    df: DataFrame,
    target: str,
    order_by: str,
    output: str,
    trial: Trial = Trial(),
    policy: Policy = Policy(),
    predict: Predictor = predict_tree,
) -> DataFrame:
    """Like `backtest_csv`, for a typed table with any column names; see `load_table_data_sets`."""
    data_sets = load_table_data_sets(df, target, order_by, output, trial)
    return _run_backtest(data_sets, output, trial, policy, predict)


def backtest_samples(
    samples: DataFrame,
    output: str,
    trial: Trial = Trial(),
    policy: Policy = Policy(),
    predict: Predictor = predict_tree,
) -> DataFrame:
    """Like `backtest_csv`, for data sets of named readings."""
    return _run_backtest(
        load_sample_data_sets(samples, trial), output, trial, policy, predict
    )


def mask_values(data_sets: DataSets, rate: str, seed: int | str) -> Streams:
    """Mask an exact fraction of each feature, keeping the originals as the provider's values.

    An unmasked copy of one of its rows is prepended to each data set as a warm-up row.
    """
    rows, id_col = data_sets.rows, data_sets.identity
    data_set_keys = [key for key in rows.keys if key in data_sets.names.columns]
    # Derive a separate seed per data set, since line numbers repeat across files.
    seed = seeded_hash(seed, "data set", *data_set_keys)
    feature_counts = data_sets.names.selectExpr(
        *data_set_keys, "size(features) AS n_features"
    )
    with_counts = rows.select(id_col).overall(n="count(*)").join(feature_counts).frame
    cutoffs = pin(
        compute_mask_cutoffs(with_counts, rows.keys, id_col, "n_features", rate, seed)
    )
    flagged = rows.join(cutoffs).transform(with_mask, id_col, seed)
    masked = flagged.derive(
        **replace_cells_sql("masked", "NULL", "NULL"),
        true_numbers="numbers",
        true_levels="levels",
    )
    unmasked_columns = {"numbers": "true_numbers", "levels": "true_levels"}
    return prepend_warmup_row(masked, id_col, unmasked_columns, seed)


def sweep_missingness(
    data_sets: DataSets,
    missing_rates: Sequence[Amount],
    seeds: Sequence[int],
    policy: Policy = Policy(),
    predict: Predictor = predict_tree,
) -> DataFrame:
    """Backtest every combination of missing rate, cost schedule and seed in a single job.

    Returns the mean and standard deviation of the final kappa and spend across runs, grouped by
    rate and schedule. A run is one data set with one seed.
    """
    variants = data_sets.rows.repeat(
        missing_rate=[*map(share, missing_rates)], seed=[*map(str, seeds)]
    )
    masked = mask_values(replace(data_sets, rows=variants), "missing_rate", "seed")
    runs = masked.repeat(cost_strategy=[*map(text, COST_SCHEDULES)])
    decisions = acquire(runs, policy, per_stream=["cost_strategy", *data_sets.layout])
    return aggregate(
        outcomes(decisions, predict),
        ["missing_rate", "cost_strategy"],
        n_runs="count(*)",
        mean_kappa="avg(kappa)",
        stddev_kappa="stddev_pop(kappa)",
        mean_spent="avg(spent)",
        stddev_spent="stddev_pop(spent)",
        spent_per_record="sum(spent) / sum(n_records)",
    )


def export_drift_data_set(
    spark: SparkSession,
    size: int,
    switch_at: int,
    output: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write concept-drift ``records`` as CSV, with their ``feature_kinds``, and read them back."""
    records = generate_drifting_records(spark, size, switch_at, seed)
    export_csv(records, f"{output}/records")
    publish_tables(
        output, feature_kinds=_build_feature_kinds(spark, Features.of(records))
    )
    return read_export(spark, f"{output}/records", records.schema)


def _store_parsed_lines(
    parsed: DataFrame, output: str, **extra_tables: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write the ``lines`` table to avoid reparsing; return valid records and the ``quarantine``."""
    pruned = derive(parsed, line_text="if(status = 'ok', NULL, line_text)")
    table = StoredTable(parsed.sparkSession, f"{output}/lines", partition_by="status")
    lines = table.replace(pruned).read()
    rejected = lines.where("status != 'ok'").select(
        "file_id", "line_no", "line_text", "status"
    )
    quarantine = publish_tables(output, quarantine=rejected, **extra_tables)[
        "quarantine"
    ].read()
    return lines.where("status = 'ok'").drop("line_text", "status"), quarantine


def _build_data_sets(
    records: DataFrame, file_layouts: DataFrame, trial: Trial
) -> DataSets:
    """Order each file's packed records and optionally one-hot encode with a per-file vocabulary."""
    rows = order_streams(records, ["file_id"], ["line_no"])
    file_key = ["file_id"]
    if trial.max_records is not None:
        rows = rows.head(trial.max_records)
        records = rows.frame
    if not trial.encode:
        if "columns" not in file_layouts.columns:
            return DataSets(rows, "line_no", file_layouts)
        positions_expr = "transform(columns, own -> array_position(sort_array(columns), own) - 1) AS places"
        with_positions = rows.join(file_layouts.selectExpr(*file_key, positions_expr))
        return DataSets(
            with_positions,
            "line_no",
            file_layouts.select(*file_key, "features", "columns"),
            ("places",),
        )

    cells = records.selectExpr(
        *file_key, "posexplode(levels) AS (feature_idx, cat)"
    ).dropna()
    cells = derive(
        cells, feature="concat('categorical column ', feature_idx, ' of ', file_id)"
    )
    vocabulary = pin(build_vocabulary_from_cells(cells, file_key, trial.max_levels))
    encoded = rows.join(vocabulary).derive(
        n_scaled="size(numbers)",
        numbers=f"numbers || cast({dummies_sql('levels')} AS array<double>)",
        levels=array([], "string"),
    )
    dummy_name_expr = (
        "dummy -> concat(features[n_numeric + dummy.feature_idx], '_', dummy.cat)"
    )
    names_expr = f"slice(features, 1, n_numeric) || nvl(transform(vocabulary, {dummy_name_expr}), array())"
    file_layouts = file_layouts.join(vocabulary, file_key, "left").selectExpr(
        *file_key, f"{names_expr} AS features"
    )
    return DataSets(
        encoded.drop("vocabulary"), "line_no", pin(file_layouts), ("n_scaled",)
    )


def _run_backtest(
    data_sets: DataSets, output: str, trial: Trial, policy: Policy, predict: Predictor
) -> DataFrame:
    keys = list(data_sets.rows.keys)
    masked = mask_values(data_sets, share(trial.missing_rate), trial.seed)
    decisions = acquire(masked, policy, data_sets.layout, SNAPSHOT_INTERVAL)
    passthrough_columns = [
        data_sets.identity,
        "copied",
        "masked",
        "size(numbers) + size(levels) AS n_features",
    ]
    steps = pin(evaluate(decisions, predict, passthrough_columns).frame)
    settings = policy.describe() | {
        f"trial_{name}": value for name, value in vars(trial).items()
    }
    store_history(
        build_run_history(steps, keys, "n_features"),
        keys,
        data_sets.names,
        output,
        settings,
    )
    with_names = look_up(steps.where("seq > 0"), data_sets.names, keys, "left")
    source_column_exprs = [
        f"transform({name}, i -> columns[i]) AS {name}_columns"
        for name in _POSITION_COLUMNS
    ]
    return with_names.selectExpr(
        *keys,
        "seq AS step",
        data_sets.identity,
        "label",
        "copied",
        *(
            f"transform({name}, i -> features[i]) AS {name}"
            for name in _POSITION_COLUMNS
        ),
        *(source_column_exprs if "columns" in with_names.columns else ()),
        "double(spent) AS spent",
        "double((seq + 1) * budget_rate) AS received",
        "predicted",
        "accuracy",
        "kappa",
    )


def _build_feature_kinds(spark: SparkSession, features: Features) -> DataFrame:
    feature_names = spark.sql(
        f"SELECT posexplode({features.name_array}) AS (feature_idx, feature)"
    )
    kind_expr = f"if(feature_idx < {len(features.numeric)}, 'numeric', 'categorical')"
    return feature_names.selectExpr("*", f"{kind_expr} AS kind")
