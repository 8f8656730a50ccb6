"""Shared pytest fixtures for the Spark session and test data directories."""

import logging
import re
import time
import uuid
from functools import cache, partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelgauge.registry import get_all_queries
from reelgauge.session import Batches, build_session
from reelgauge.sources import scratch
from tests.odd_rows import make_edge_case_tables
from tests.support import get_shared_data_dir, write_tables

_BULKY_EVENTS = [
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
]


@pytest.fixture(scope="session")
def event_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(event_dir, tmp_path_factory):
    # Use a time zone with daylight saving to expose results that depend on the session time zone.
    # Failed tasks are retried once, to mimic retries on a cluster.
    settings = {
        "spark.master": "local[*, 2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(event_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(_BULKY_EVENTS),
    }
    with build_session("reelgauge tests", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    yield apply_settings
    apply_settings(dict(original_settings))


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins to mimic cluster-scale plans."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def events_of(spark):
    """Return a function that runs an action and returns its result and its Spark event log."""
    event_dir = Path(spark.sparkContext.getConf().get("spark.eventLog.dir"))

    def read_new_events(log_file) -> str:
        # Events are logged in order but asynchronously, so run a marker job and wait for it.
        marker = uuid.uuid4().hex
        text = ""
        deadline = time.monotonic() + 60
        spark.sparkContext.setJobDescription(marker)
        spark.range(1, numPartitions=1).collect()
        spark.sparkContext.setJobDescription(None)
        while marker not in (text := text + log_file.read().decode("latin-1")):
            assert time.monotonic() < deadline, "the event log has stalled"
            time.sleep(0.02)
        return text

    def capture_events(action) -> tuple:
        with next(event_dir.glob("local-*")).open("rb") as log_file:
            log_file.seek(0, 2)
            read_new_events(log_file)
            return action(), read_new_events(log_file)

    return capture_events


@pytest.fixture
def largest_task(events_of):
    """Return a function that runs an action and reports the most shuffle records any task read."""

    def get_max_shuffle_read(action) -> int:
        return max(
            map(int, re.findall(r'"Total Records Read":(\d+)', events_of(action)[1]))
        )

    return get_max_shuffle_read


@pytest.fixture
def kill_first_attempts(spark, monkeypatch):
    """Return a function that enables fault injection for `mapInArrow` and scratch write tasks.

    Each task fails on its first attempt, after producing its output.
    """
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    write_table = scratch.write_table

    def map_with_failure(df: DataFrame, func, schema) -> DataFrame:
        def fail_first_attempt(batches: Batches) -> Batches:
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("this task was lost")

        return map_in_arrow(df, fail_first_attempt, schema)

    def write_with_failure(df: DataFrame, path: str) -> DataFrame:
        return write_table(map_with_failure(df, iter, df.schema), path)

    def enable_failures() -> None:
        monkeypatch.setattr(df_class, "mapInArrow", map_with_failure)
        monkeypatch.setattr(scratch, "write_table", write_with_failure)

    return enable_failures


@pytest.fixture
def job_log(caplog):
    caplog.set_level(logging.INFO, logger="reelgauge")
    return caplog


@pytest.fixture(scope="session")
def shared_dir():
    return get_shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shared_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_runs(spark, odd_dir, events_of):
    def execute_query(name: str) -> tuple:
        df = get_all_queries()[name](spark, odd_dir)
        return df, df.toArrow()

    @cache
    def get_query_run(name: str) -> SimpleNamespace:
        (df, rows), events = events_of(partial(execute_query, name))
        plan_nodes = set(re.findall(r'"nodeName":"(\w+)', events))
        return SimpleNamespace(frame=df, rows=rows, nodes=plan_nodes)

    return get_query_run


@pytest.fixture
def on_odd_rows(odd_runs, like_a_cluster):
    """Return a function that runs a named query on the edge-case tables.

    A run holds the executed DataFrame (`frame`), its `rows` and the `nodes` of all executed plans.
    Runs are cached, so result tests and plan tests share one execution.
    """
    return odd_runs
