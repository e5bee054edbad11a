"""Tests for running Spark actions concurrently."""

import time
from pathlib import Path
from threading import Barrier

import pytest

from lendmill import scratch
from lendmill.concurrency import map_concurrently, run_concurrently


def test_actions_run_concurrently_and_preserve_result_order(spark):
    barrier = Barrier(3, timeout=30)

    def count_rows(num_rows):
        barrier.wait()
        return spark.range(num_rows).count()

    assert map_concurrently(spark, count_rows, [30, 10, 20]) == [30, 10, 20]
    assert run_concurrently(spark) == []


def test_exception_propagates_after_other_actions_finish(spark):
    finished = []

    def slow_action():
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert finished


def test_actions_inherit_local_properties_and_scratch_scope(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "reports")
    try:
        with scratch.short_lived(spark):
            pool, scratch_dir = run_concurrently(
                spark,
                lambda: sc.getLocalProperty("spark.scheduler.pool"),
                lambda: scratch.create_scratch_folder(spark, "passing"),
            )
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
    assert pool == "reports" and not Path(scratch_dir).exists()
