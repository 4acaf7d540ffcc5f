import time

import pytest

from seamark.session import map_concurrently, shared, run_concurrently, using
from seamark.sources.tables import read_table


def test_read_table_does_not_modify_session_conf(small):
    session = small.spark.newSession()
    session.conf.unset("spark.sql.parquet.outputTimestampType")
    original_conf = session.conf.getAll
    read_table(session, small.folder, "operations").count()
    assert session.conf.getAll == original_conf


def test_session_conf_is_restored_after_override(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    with using(
        session,
        {"spark.sql.shuffle.partitions": "1", "spark.sql.files.minPartitionNum": "2"},
    ):
        assert session.conf.get("spark.sql.shuffle.partitions") == "1"
    assert session.conf.getAll == original_conf


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed = []

    def slow_step():
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_step)
    assert completed == ["slow"]


def test_shared_step_runs_once_per_argument_across_threads(spark):
    calls = []

    @shared
    def step(name):
        calls.append(name)
        time.sleep(0.1)
        return name.upper()

    assert map_concurrently(spark, ["a1", "a2", "b1"], lambda name: step(name[0])) == {
        "a1": "A",
        "a2": "A",
        "b1": "B",
    }
    assert sorted(calls) == ["a", "b"]
