"""Tests for data sources: stored tables, CSV files and named feature readings."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from gapwise.features import Features
from gapwise.functions.sql import text
from gapwise.operators import encoding
from gapwise.sources import store
from gapwise.sources.csv import (
    CsvInference,
    CsvLayout,
    export_csv,
    build_file_layouts,
    parse_packed_lines,
    profile_columns,
    read_export,
    read_lines,
)
from gapwise.sources.readings import collect_feature_lists, get_labelled_samples
from gapwise.sources.store import StoredTable
from tests.support.checks import collect_rows
from tests.support.odd_tables import EDGE_CASE_TEXTS


def make_key_value_df(spark, **values):
    rows = ", ".join(f"('{key}', {value})" for key, value in values.items())
    return spark.sql(f"SELECT * FROM VALUES {rows} AS pairs(key, value)")


def read_key_values(table, **options):
    rows = collect_rows(table.read(**options))
    assert len({row["key"] for row in rows}) == len(rows)
    return {row["key"]: row["value"] for row in rows}


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path).replace(make_key_value_df(spark, a=1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(4).selectExpr("'b' AS key", "1 div (id - 3) AS value")
        )
    assert read_key_values(table) == {"a": 1}
    table.replace(make_key_value_df(spark, c=3))
    assert read_key_values(StoredTable(spark, tmp_path)) == {"c": 3}


def test_upsert_handles_updates_deletes_insert_only_rows_and_retries(spark, tmp_path):
    table = StoredTable(spark, tmp_path, key=["key"])
    table.upsert(make_key_value_df(spark, a=1, b=1, c=1), 3)
    table.upsert(
        make_key_value_df(spark, a=2, b=0, c=9, d=9),
        5,
        "value = 0",
        insert_only_if="value = 9",
    )
    table.upsert(make_key_value_df(spark, a=7), 5)
    assert read_key_values(table) == {"a": 2, "c": 1, "d": 9}
    assert read_key_values(table, before=5) == {"a": 1, "b": 1, "c": 1}


def test_upserts_are_compacted_at_version_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_LIVE_VERSIONS", 2)
    table = StoredTable(spark, tmp_path, key=["key"])
    for change in ({"a": 1, "b": 1}, {"c": 2}, {"a": 3, "b": 0}, {"c": 4}):
        table.upsert(make_key_value_df(spark, **change), remove_if="value = 0")
        assert dict(table.last_changes().collect()) == change
    assert [version.number for version in table.versions()] == [3, 2]
    assert read_key_values(table) == {"a": 3, "c": 4}


def test_csv_export_overwrites_previous_output_and_round_trips(spark, tmp_path):
    control_chars = ["\t", "\r", "\n", "\r\n", "\0", "\N{BYTE ORDER MARK}a"]
    texts = [None, *EDGE_CASE_TEXTS, *control_chars, " a ", '\\"', '",', "text"]
    numbers = [None, 0.1 + 0.2, 5e-324, -1.7976931348623157e308, 1e22, 2.0**-44]
    rows = [(value, numbers[i % 6], i, value) for i, value in enumerate(texts)]
    df = spark.createDataFrame(rows, "text string, number double, id int, last string")
    export_csv(df.limit(2), tmp_path)
    files = Path(export_csv(df, tmp_path)).glob("*.csv")
    assert {file.read_bytes().split(b"\n")[0] for file in files} == {
        b"text,number,id,last"
    }
    assert read_export(spark, tmp_path, df.schema).orderBy("id").collect() == rows


def test_strings_round_trip_as_sql_literals(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "${spark.app.name}",
        "\\u0041",
        "\\%",
        "a' || 'b",
        "--",
        ":name",
        "\0",
    ]
    assert list(spark.range(1).selectExpr(*map(text, texts)).first()) == texts


def test_csv_reader_numbers_lines_and_infers_layout(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "256")
    data_lines = [f"{i % 2},{i}.5,bay {i % 3}" for i in range(100)]
    (tmp_path / "a.csv").write_text(
        "\n".join(['grade,"mm, dry",bay', *data_lines, "1,oops,bay 0"])
    )
    lines_df = read_lines(session, str(tmp_path))
    layouts_df = build_file_layouts(
        profile_columns(lines_df, CsvInference("grade", numeric_share=0.9))
    )
    assert layouts_df.select("features", "n_numeric").collect() == [
        (["mm, dry", "bay"], 1)
    ]
    parsed = collect_rows(parse_packed_lines(lines_df, layouts_df).orderBy("line_no"))
    assert [row["numbers"][0] for row in parsed] == [i + 0.5 for i in range(100)] + [
        None
    ]
    assert (parsed[-1]["line_no"], parsed[-1]["status"]) == (101, "bad_number")


def test_rejects_target_column_missing_from_header():
    with pytest.raises(ValueError, match="not in the header: grade"):
        CsvLayout(("x", "label"), ("x",), "grade")


def sample(spark, entries_sql):
    return spark.sql(
        f"SELECT 1 AS sample_id, 1 AS dataset_id, 0 AS event_ts, 7 AS label, {entries_sql} AS entries"
    )


def test_accepts_readings_as_map_column(spark):
    samples = get_labelled_samples(sample(spark, "map('y', 1, 'label', 2)"))
    assert collect_rows(collect_feature_lists(samples)) == [
        {"dataset_id": 1, "features": ["y", "label"]}
    ]


def test_rejects_samples_with_invalid_schema(spark):
    with pytest.raises(ValueError, match="named numeric readings"):
        get_labelled_samples(sample(spark, "array(1.0, 2.0)"))
    with pytest.raises(ValueError, match="need the columns label"):
        get_labelled_samples(sample(spark, "map('y', 1)").drop("label"))


def test_infers_feature_types_from_schema(spark):
    df = spark.sql("SELECT 'a' AS label, 'b' AS t, true AS f, 1.5 AS d, 2 AS bin")
    assert Features.of(df, as_categorical=["bin"]) == Features(("f", "d"), ("t", "bin"))
    with pytest.raises(ValueError, match="not a number or text"):
        Features.of(df.selectExpr("array(d) AS nested"))
    conflicting = Features.of(df.selectExpr("d AS cost", "t AS feature_cost"))
    assert (
        conflicting.own_names == ("cost", "feature_cost")
        and len({"cost", *conflicting.names}) == 3
    )


def test_build_vocabulary_rejects_high_cardinality_column(spark):
    with pytest.raises(PySparkException, match="id has over 3 levels"):
        encoding.build_vocabulary(spark.range(4), ["id"], max_levels=3).collect()
