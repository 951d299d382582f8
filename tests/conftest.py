from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from clickvalue.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        # A large UTC offset with daylight saving exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        # Fail on accidental cross joins.
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "4",
        # The optimising JIT compiler and full plan descriptions only add overhead on tiny datasets.
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = create_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure) -> None:
    """Disable partition coalescing and broadcast joins to mimic execution on large data."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "7")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.clickvalue.broadcastBytes", "0")
