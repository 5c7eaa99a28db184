from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from tests.event_log import EventLog
from tests.rough_data import write_dirty_copy
from yardbook.session import setting

UNLOGGED_EVENTS = (
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        # Retry failed tasks, as a cluster would.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a fractional UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.eventLog.enabled", "true")
        .config("spark.eventLog.dir", str(tmp_path_factory.mktemp("events")))
        .config("spark.eventLog.compress", "false")
        .config("spark.eventLog.rolling.enabled", "false")
        .config("spark.eventLog.excludedPatterns", ",".join(UNLOGGED_EVENTS))
        .config("spark.sql.ui.explainMode", "simple")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def event_log(spark) -> EventLog:
    return EventLog(spark)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override session config for the duration of a test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(setting(spark, key, value))


@pytest.fixture
def mounted(spark, tmp_path) -> Iterator[str]:
    """Mount ``tmp_path`` at a ViewFS URI that resolves only via Hadoop with the session config."""
    mount_table = f"mount{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark.conf.set(link_key, tmp_path.as_uri())
    yield f"viewfs://{mount_table}/data"
    spark.conf.unset(link_key)


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    """A data directory with far more nulls, duplicates, conflicts and skew than the sample data."""
    return write_dirty_copy(tmp_path_factory.mktemp("rough"))
