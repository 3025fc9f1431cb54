"""Shared test setup for Spark sessions, input tables and the query results under test."""

import os

import pytest

from gapwise.plans.recurrence import SEGMENT_SETTING
from gapwise.plans.streams import SPLIT_SETTING
from gapwise.session import get_or_create_session

# Use low limits so that the larger test streams span several blocks, segments and Arrow batches.
SMALL_BLOCK_CONF = {
    SPLIT_SETTING: "70",
    SEGMENT_SETTING: "200",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # This time zone has a DST transition within the test data; results must not depend on it.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry failed tasks once, to mimic a cluster.
    session = get_or_create_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    session = spark.newSession()
    for name, value in SMALL_BLOCK_CONF.items():
        session.conf.set(name, value)
    return session


def _get_query_key(item):
    marker = item.get_closest_marker("query")
    return marker.kwargs["function"], marker.kwargs["on"]
