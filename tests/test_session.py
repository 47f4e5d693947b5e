"""Tests that session helpers leave the caller's SparkSession state unchanged."""

from functools import partial
from pathlib import Path
from threading import Barrier

import pytest

from quayside.session import run_concurrently, settings
from quayside.storage.scratch import materialize, scratch_scope


def test_parallel_steps_inherit_local_properties_without_sharing_them(spark):
    sc, write_barrier = spark.sparkContext, Barrier(2)

    def append_owner(name: str) -> str:
        sc.setLocalProperty("owner", f"{sc.getLocalProperty('owner')} {name}")
        write_barrier.wait(timeout=30)
        return sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    assert run_concurrently(
        spark, partial(append_owner, "a"), partial(append_owner, "b")
    ) == ["caller a", "caller b"]


def test_settings_are_restored_after_error(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": 99,
        "spark.sql.files.maxPartitionBytes": 99,
    }
    with pytest.raises(KeyError), settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "99"
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
