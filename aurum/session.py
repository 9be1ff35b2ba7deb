"""Session settings and the shared work folder.

All price logic works on UTC instants: partition dates, epoch-aligned buckets
and rendered timestamps would shift under any other session time zone, so
every entry point pins ``spark.sql.session.timeZone`` to UTC.

Intermediate tables (stored completions, staged batches, stream sinks) are
written below the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be shared storage on a cluster; only when nothing is configured
(a laptop or a test run) is a local scratch folder created.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of this library should carry.  AQE re-plans joins
# at run time from measured sizes (small sides become broadcasts only after
# their size is known) and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffles may use many partitions: AQE coalesces them towards this size
    # and splits rebalanced writes that exceed it.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A JSON object with a repeated key keeps the last value, as JSON readers usually do.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "aurum", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the settings the price logic relies on in an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  If
    neither is set, a scratch folder is created and registered as the
    checkpoint dir, which is only appropriate for single-machine runs.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aurum-work-"))
        configured = spark.sparkContext.getCheckpointDir()
    return configured.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path below the work folder for one run."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of a local session.

    Operators that run Python code in tasks (pandas UDFs, ``mapInPandas``)
    call this.  On a cluster the package is expected on the executors
    already (installed, or passed with ``--py-files``), so nothing is done.
    In local mode the workers start from the driver's working directory;
    only if the package is not importable from there (nor from PYTHONPATH)
    is it zipped once and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    visible = [os.getcwd()] + os.environ.get("PYTHONPATH", "").split(os.pathsep)
    if any(p and os.path.abspath(p) == parent for p in visible):
        _SHIPPED.add(app)
        return
    import zipfile

    staging = tempfile.mkdtemp(prefix="aurum-code-")
    archive = os.path.join(staging, "aurum.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("aurum", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path exists and is a directory."""
    if not path_exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, on the file system that holds them."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in fs.globStatus(found) or []]
