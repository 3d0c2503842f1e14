"""Tests that writing intermediate tables restores the Spark session configuration."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from exospark.llm import scratch

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_concurrent_writes_restore_setting_after_last_write_finishes(
    spark, monkeypatch
):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    started_events, release_events = (
        {name: threading.Event() for name in "ab"} for _ in range(2)
    )

    def blocking_store(df, name):
        started_events[name].set()
        assert release_events[name].wait(30)
        return spark.conf.get(SHUFFLE_CLEANUP_SETTING)

    monkeypatch.setattr(scratch, "store", blocking_store)
    with ThreadPoolExecutor(2) as pool:
        futures = {}
        for name in "ab":
            futures[name] = pool.submit(scratch.settle, spark.range(1), name)
            assert started_events[name].wait(30)
        for name in "ab":
            release_events[name].set()
            assert futures[name].result() == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_value


def test_failed_write_restores_setting(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with pytest.raises(Exception, match="no such row"):
        scratch.settle(
            spark.range(1, numPartitions=1).selectExpr(
                "string(raise_error('no such row')) AS value"
            )
        )
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_value
