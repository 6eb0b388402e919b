"""The shared work folder and scratch paths."""

from __future__ import annotations

from granary.session import as_uri, scratch_path, shared_root


def test_shared_root_is_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith("file:///") and "/x-" in a


def test_as_uri():
    assert as_uri("/tmp/a") == "file:///tmp/a"
    assert as_uri("file:/tmp/a") == "file:///tmp/a"
    assert as_uri("file:///tmp/a") == "file:///tmp/a"
    assert as_uri("hdfs://nn/a") == "hdfs://nn/a"
