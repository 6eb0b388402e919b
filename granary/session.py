"""Session settings and the shared work folder used to cut lineage and hold stream state."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC wall-clock times, adaptive execution, no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Stream state kept on local disk by RocksDB rather than on the JVM heap: the streams keep one
    # entry per product or transfer for good.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "granary",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be set by whoever runs the session. Only a local-mode session without
    one gets a fresh folder of its own, because there every executor shares the host's disk.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder all executors share")
    root = tempfile.mkdtemp(prefix="granary-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def as_uri(path: str) -> str:
    """``path`` as a URI that Spark, PyArrow and urllib all read (local paths become file:///)."""
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    if path.startswith("/"):
        return "file://" + path
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, for one run's written tables or stream state."""
    return as_uri(f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}")


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: fixed rows that no cache or rerun can change."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[tuple[str, str]] = set()


def ship_to_executors(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable by the session's Python workers (once per application).

    The steps that run Python on executors (file transfers, the catalogue source, CSV parsing,
    stream state) pickle functions of this package by reference, so executors must be able to
    import it. When it is not installed there, it is zipped on the driver and added with
    ``SparkContext.addPyFile``, the programmatic form of ``--py-files``; Spark copies the archive
    to every executor.
    """
    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    sc = spark.sparkContext
    key = (sc.applicationId, package_dir)
    if key in _SHIPPED:
        return
    parent, name = os.path.split(package_dir)
    folder = tempfile.mkdtemp(prefix=f"{name}-pyfiles-")
    archive = shutil.make_archive(os.path.join(folder, name), "zip", root_dir=parent, base_dir=name)
    sc.addPyFile(archive)
    _SHIPPED.add(key)
