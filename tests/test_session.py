"""The shared folder comes from the session's checkpoint setting."""

from __future__ import annotations

from marketspark.functions.partitioning import shuffle_partitions
from marketspark.session import path_exists, scratch_path, shared_dir


def test_shared_dir_is_the_checkpoint_dir(spark):
    assert shared_dir(spark) == spark.sparkContext.getCheckpointDir()
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(shared_dir(spark))
    assert path_exists(spark, shared_dir(spark)) and not path_exists(spark, a)


def test_shuffle_partitions_follow_the_session(spark):
    df = spark.range(3)
    assert shuffle_partitions(df) == int(spark.conf.get("spark.sql.shuffle.partitions"))
