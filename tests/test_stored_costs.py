"""Tests for the per-task sort, shuffle and memory costs of jobs on stored records."""

import re
import threading

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import lit

from gapwise.features import Features
from gapwise.jobs import retraining
from gapwise.operators import periodic
from gapwise.operators.acquisition import acquire, acquire_records
from gapwise.operators.budget import approve_requests, with_rate
from gapwise.operators.metrics import add_running_metrics
from gapwise.operators.records import pack_features_sql, build_record_streams
from gapwise.plans.streams import RunningAggregate, StreamSizes, Streams
from gapwise.policy import Policy
from tests.support.checks import collect_rows

FEATURES = Features(("x", "y"), ("color",))


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with auto-broadcast disabled so small tables join like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(scope="module")
def provider(session):
    return session.range(120, numPartitions=1).selectExpr(
        "id AS record_id",
        "id % 11D AS x",
        "nullif(id % 7D, 3) AS y",
        "string(id % 6) AS color",
    )


@pytest.fixture(scope="module")
def observed(provider):
    return provider.selectExpr(
        "record_id",
        "record_id % 4 AS stream_id",
        "timestamp_seconds(pmod(hash(record_id), 200000)) AS event_ts",
        "string(record_id % 3) AS label",
        *FEATURES.each(
            "if(hash(record_id, {position}) % 3 = 0, NULL, {value}) AS {value}"
        ),
    )


@pytest.fixture(scope="module")
def records(observed, provider):
    return build_record_streams(observed, FEATURES, provider)


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def count_stream_sorts(plan):
    return len(re.findall(r"Sort \[stream_id#\d+L ASC NULLS FIRST,", plan))


def collect_sorted_rows(streams):
    return collect_rows(
        streams.frame.coalesce(1).sortWithinPartitions(*streams.keys, "seq")
    )


def test_running_aggregates_order_by_seq_after_sort_column_is_replaced(records):
    time_reversed = records.derive(event_ts="timestamp_seconds(-seq)")
    running_counts = time_reversed.running(
        {"n": RunningAggregate("sum", "1", before=True)}
    ).select("n")
    assert [row["n"] for row in collect_sorted_rows(running_counts)] == [*range(30)] * 4


def test_daily_feature_vectors_match_for_scalar_counts_and_map_fallback(
    observed, tmp_path, monkeypatch
):
    n_maps, vectors = [], []

    def capture_inputs(examples_df, classifier, build_vector, *limits):
        n_maps.append(examples_df.schema.simpleString().count("map<"))
        vectors.append(
            dict(
                examples_df.select(
                    "example_id", build_vector(["0", "1", "2"], [])
                ).collect()
            )
        )

    monkeypatch.setattr(retraining, "predict_by_period", capture_inputs)
    monkeypatch.setattr(retraining, "_store", lambda *_: None)
    retraining.predict_daily(observed, DecisionTreeClassifier(), tmp_path)
    monkeypatch.setattr(retraining, "_PLAIN_COUNTS", 1)
    retraining.predict_daily(observed, DecisionTreeClassifier(), tmp_path)
    assert n_maps == [0, 1] and vectors[0] == vectors[1] and len(vectors[0]) == 120


def test_models_train_sequentially_when_cache_limit_is_exceeded(session, monkeypatch):
    examples_df = session.range(8, numPartitions=1).selectExpr(
        "id AS example_id",
        "date_add(DATE'2025-01-01', int(id % 4)) AS period",
        "'a' AS label",
    )
    thread_ids = set()

    def build_vector(*_):
        thread_ids.add(threading.get_ident())
        return lit(0)

    monkeypatch.setattr(periodic, "_CACHED_ROWS_PER_CORE", 0)
    predictions_df = periodic.predict_by_period(
        examples_df, DecisionTreeClassifier(), build_vector
    )
    assert len(thread_ids) == 1 and predictions_df.where("predicted = 'a'").count() == 6


def test_variant_join_partitions_scale_with_row_count(session, records, monkeypatch):
    monkeypatch.setattr("gapwise.plans.streams.TASK_ROWS", 30)
    cutoffs_df = session.range(8).selectExpr(
        "id div 2 AS stream_id", "int(id % 2) AS seed", "id"
    )
    joined_df = records.select().repeat(seed=["0", "1"]).join(cutoffs_df).frame
    assert joined_df.rdd.getNumPartitions() == 8
    assert joined_df.where("id = 2 * stream_id + seed").count() == 240


def test_fixed_schema_acquisition_avoids_higher_order_functions(records, plan):
    fixed_schema_result = acquire_records(records, FEATURES, Policy())
    assert "lambdafunction" not in plan(fixed_schema_result.frame)
    packed_result = acquire(
        records.select(*pack_features_sql(FEATURES, truth=True)), Policy()
    )
    assert collect_sorted_rows(fixed_schema_result) == collect_sorted_rows(
        packed_result
    )


def make_long_request_streams(session, lengths):
    """Build long streams in a single partition, with enough budget for every second request."""
    requests_df = session.range(max(lengths), numPartitions=1).selectExpr(
        f"posexplode(array({', '.join(map(str, lengths))})) AS (stream_id, length)",
        "id AS seq",
        "1D AS gain",
        "2 AS cost",
        "1 AS budget_rate",
    )
    sizes = StreamSizes(max(lengths), 20, 1, "true", n_rows=sum(lengths))
    return Streams(("stream_id",), sizes, None, requests_df.where("seq < length"))
