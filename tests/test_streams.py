"""Tests for stream partitioning: long streams are split across tasks without changing results."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from gapwise.operators.acquisition import acquire
from gapwise.operators.records import take_first_records
from gapwise.operators.refitting import RefitSettings, predict_tree
from gapwise.operators.separation import compute_categorical_separation
from gapwise.plans import streams
from gapwise.plans.cluster import (
    CHECKPOINT_SETTING,
    pin,
    releasing_scratch,
    create_scratch_folder,
    run_concurrently,
    prefilter_by_keys,
    workspace,
)
from gapwise.plans.streams import (
    SPLIT_SETTING,
    RunningAggregate,
    measure_stream_sizes,
    order_streams,
)
from gapwise.policy import Policy
from tests.support.checks import collect_rows


def make_skewed_df(spark):
    """Return a DataFrame where one stream holds half the rows, all with the same `moment`."""
    return spark.range(4000).selectExpr(
        "if(id < 2000, 0, id div 10) AS stream_id",
        "0 AS moment",
        "id",
        "nullif(hash(id) % 5, 0) AS value",
        "id % 3 AS kind",
    )


def make_ordered_streams(spark):
    return order_streams(make_skewed_df(spark), ["stream_id"], ["moment", "id"])


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_pin_writes_to_shared_checkpoint_dir(spark):
    (file_uri,) = pin(spark.range(1, numPartitions=1)).inputFiles()
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(file_uri).path.startswith(urlparse(shared_dir).path)


def test_workspace_cleans_up_only_its_own_tables(spark):
    with workspace(spark) as materialize:
        temp_df = materialize(spark.range(1, numPartitions=1))
        paths = [
            Path(urlparse(df.inputFiles()[0]).path) for df in (temp_df, pin(temp_df))
        ]
    assert [path.exists() for path in paths] == [False, True]


def test_job_cleans_up_only_its_own_scratch_folders(spark):
    existing_folder = create_scratch_folder(spark)
    with releasing_scratch():
        (job_folder,) = run_concurrently(spark, [lambda: create_scratch_folder(spark)])
    folders = (existing_folder, job_folder, create_scratch_folder(spark))
    assert [Path(urlparse(folder).path).exists() for folder in folders] == [
        True,
        False,
        True,
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=stub_context))


def test_only_streams_above_split_threshold_are_long(spark, splitting_spark):
    assert measure_stream_sizes(make_skewed_df(spark), ["stream_id"]).is_long is None
    sizes = measure_stream_sizes(make_skewed_df(splitting_spark), ["stream_id"])
    long_streams_df = (
        make_skewed_df(spark).where(sizes.is_long).select("stream_id").distinct()
    )
    assert (sizes.longest, collect_rows(long_streams_df)) == (2000, [{"stream_id": 0}])


def test_streams_exceeding_max_task_rows_are_long(splitting_spark, monkeypatch):
    monkeypatch.setattr(streams, "MAX_TASK_ROWS", 90)
    monkeypatch.setattr(streams, "LONG_ONE_IN", 5)
    uniform_df = splitting_spark.range(4000).selectExpr("id div 100 AS stream_id")
    assert (
        uniform_df.where(
            measure_stream_sizes(uniform_df, ["stream_id"]).is_long
        ).count()
        == 4000
    )


def test_null_stream_keys_are_rejected(spark):
    with pytest.raises(ValueError, match="needs a value in value"):
        measure_stream_sizes(make_skewed_df(spark), ["value"])


def test_take_first_records_skips_duplicates(spark):
    df = spark.range(300).selectExpr("greatest(id, 200) AS id")
    assert take_first_records(df, 2, ["id"]).collect() == [(200, 0), (201, 1)]


def test_long_stream_is_distributed_across_partitions(splitting_spark):
    session = splitting_spark.newSession()
    session.conf.set(SPLIT_SETTING, "70")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals_df = (
        make_ordered_streams(session)
        .running({"total": RunningAggregate("sum", "value")})
        .long
    )
    counts_df = totals_df.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), F.max("total")
    )
    assert max(row["n"] for row in collect_rows(counts_df)) <= 2000 / 3


def test_tree_fitting_is_distributed_and_uses_only_earlier_rows(spark, splitting_spark):
    def collect_predictions(session, label_expr="string(value > 0 OR kind = 1)"):
        records = make_ordered_streams(session).select(
            "id",
            f"nvl({label_expr}, 'none') AS label",
            "array(double(value), id % 7D) AS numbers",
            "array(string(kind)) AS levels",
        )
        scored_df = predict_tree(
            records, RefitSettings(refit_every=20, training_rows=90)
        ).frame
        rows = collect_rows(scored_df.withColumn("task", spark_partition_id()))
        rows = sorted(
            (row for row in rows if row["stream_id"] == 0), key=lambda row: row["id"]
        )
        return [
            [row[column] for row in rows] for column in ("predicted", "label", "task")
        ]

    (unsplit_preds, labels, _), (split_preds, _, partition_ids) = collect_predictions(
        spark
    ), collect_predictions(splitting_spark)
    assert split_preds == unsplit_preds and len(set(partition_ids)) > 3
    assert sum(pred == label for pred, label in zip(unsplit_preds, labels)) > 0.9 * len(
        labels
    )
    relabeled_preds, _, _ = collect_predictions(
        spark, "if(id < 1000, string(value > 0 OR kind = 1), 'other')"
    )
    assert (
        relabeled_preds[:1020] == unsplit_preds[:1020]
        and relabeled_preds[-1] == "other"
    )


def test_task_count_scales_with_rows_and_variants(splitting_spark, monkeypatch):
    base_task_count = streams.choose_task_count(splitting_spark, 4000)
    assert streams.choose_task_count(splitting_spark, 90_000_000) >= 360
    monkeypatch.setattr(streams, "TASK_ROWS", 4000 / (2 * base_task_count))
    ordered_streams = make_ordered_streams(splitting_spark)
    assert ordered_streams.short.rdd.getNumPartitions() == 2 * base_task_count
    assert (
        ordered_streams.repeat(rate=["1", "2", "3"]).sizes.tasks == 6 * base_task_count
    )


def acquire_at_two_budget_rates(session):
    records = make_ordered_streams(session).select(
        "string(kind) AS label",
        "array(double(value), id % 7D) AS numbers",
        "array(string(id % 6)) AS levels",
        "array(double(kind), 0D) AS true_numbers",
        "array('') AS true_levels",
    )
    return acquire(
        records.repeat(budget_rate=["0.1", "2.0"]), Policy(), ["budget_rate"]
    )


def test_transforms_that_may_reorder_rows_invalidate_known_ordering(spark):
    decisions = acquire_at_two_budget_rates(spark)
    results = [
        decisions.derive(twice="2 * seq").select("twice").drop("twice"),
        decisions.derive(n="count(*) OVER (PARTITION BY label)"),
        decisions.derive(seq="-seq"),
        decisions.repeat(copy=["1", "2"]),
    ]
    assert [result.in_order is result.short for result in results] == [
        True,
        False,
        False,
        False,
    ]


def test_materialized_level_counts_are_not_broadcast(spark, capsys):
    counts_df = make_skewed_df(spark).selectExpr(
        "moment", "kind AS label", "id div 3 AS cat", "1L AS n"
    )
    scores_df = compute_categorical_separation(pin(counts_df), ["moment"])
    assert [row.n_values for row in scores_df.collect()] == [4000]
    broadcast_joins = re.findall(
        "BroadcastHashJoin.*", get_query_plan(scores_df, capsys)
    )
    assert all(
        "LeftOuter, BuildRight" in join and "cat#" not in join
        for join in broadcast_joins
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(-5000, 5000)
    keys_df = df.where("id % 10 = 0")
    retained_ids = [
        row.id for row in prefilter_by_keys(df, keys_df.union(keys_df), "id").collect()
    ]
    assert set(retained_ids) >= set(range(-5000, 5000, 10)) and len(retained_ids) < 1010
    assert (
        prefilter_by_keys(df, keys_df.selectExpr("int(id) AS id"), "id").count()
        == 10_000
    )


def test_large_table_joins_and_sorts_use_same_partition_count(
    splitting_spark, monkeypatch, capsys
):
    def compute_running_totals():
        lookup_df = splitting_spark.range(4000).selectExpr("id", "id % 11 AS extra")
        skewed_df = make_skewed_df(splitting_spark)
        join_keys = ["id"]
        joined = order_streams(
            skewed_df,
            ["stream_id"],
            join_keys,
            lambda df: df.join(lookup_df, join_keys),
            join_keys,
        )
        return joined.running({"total": RunningAggregate("sum", "extra")})

    expected = collect_rows(compute_running_totals().frame.orderBy("id"))
    monkeypatch.setattr(streams, "TASK_ROWS", 100)
    result = compute_running_totals()
    for df, key_pattern in ((result.short, "\\(id"), (result.long, "_block")):
        assert re.search(
            rf"{key_pattern}#\d+L, {result.sizes.tasks}\)", get_query_plan(df, capsys)
        )
    assert collect_rows(result.frame.orderBy("id")) == expected
