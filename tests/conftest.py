from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starload.session import build_session
from starload.warehouse.parquet import ParquetWarehouse
from tests.samples import build_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny jobs, for which full JIT optimization costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test."""
    original_settings = {}

    def apply(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def task_metrics(
    spark, tmp_path_factory
) -> Callable[[Callable[[], object]], list[dict]]:
    """Run an action and return its per-task metrics, read from a dedicated event log."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm

    def measure(action: Callable[[], object]) -> list[dict]:
        log_dir = tmp_path_factory.mktemp("events")
        conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            sc.applicationAttemptId(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        tasks = (
            json.loads(line).get("Task Metrics")
            for line in (log_dir / "events").read_bytes().splitlines()
        )
        return [task for task in tasks if task]

    return measure


@pytest.fixture
def bytes_shuffled(task_metrics) -> Callable[[Callable[[], object]], int]:
    """Run an action and return the total shuffle bytes written by its tasks."""
    return lambda action: sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for task in task_metrics(action)
    )


@pytest.fixture
def rows_read(task_metrics) -> Callable[[Callable[[], object]], int]:
    """Run an action and return the total input records read by its tasks."""
    return lambda action: sum(
        task["Input Metrics"]["Records Read"] for task in task_metrics(action)
    )


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> ParquetWarehouse:
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["warehouse", "database"])
def any_warehouse(request):
    return request.getfixturevalue(request.param)
