"""Session settings and the shared work folder.

Jobs that cut lineage or keep streaming progress need a folder every executor can reach. The cluster names
it in ``spark.checkpoint.dir``; it is read from the session and only set here when the session runs in local
mode without one (tests, laptops).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC clock, ANSI casts, adaptive execution with skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "dupewise",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a local-mode session without one
    gets a fresh temporary folder; on a cluster a missing setting is an error, because a machine-local
    folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="dupewise-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for Python-side file access in local mode."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in local-mode Python workers, once per context.

    Jobs that run Python on executors (pandas UDFs, ``mapInPandas``) call this first. In local mode it
    zips the package into the work folder and adds it with ``addPyFile``. On a cluster the package is
    deployed like any other job code (``--py-files`` or installed on the executors), so nothing is done.
    """
    sc = spark.sparkContext
    if getattr(sc, "_dupewise_shipped", False) or not _is_local(spark):
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = local_path(work_dir(spark, "pyfiles"))
    target = os.path.join(folder, "dupewise.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    sc._dupewise_shipped = True


# Bytes that Spark hands to a Python worker at a time inside ``small_batches``.
BATCH_BYTES = 2 * 1024 * 1024


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside hand rows to Python workers in batches of about ``BATCH_BYTES``.

    Spark's own limits are 64 MiB and 10,000 rows, of which a worker holds several copies. So its memory grows
    with the rows of a task until these are reached.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialize(df, label: str):
    """Write ``df`` once to a new folder under the shared checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint, computes the rows once (an eager RDD checkpoint
    computes them twice), and the written folder survives the loss of any executor.
    """
    spark = df.sparkSession
    path = work_dir(spark, label) + "/data"
    df.write.parquet(path)
    written = spark.read.parquet(path)
    written._dupewise_folder = path
    return written


def discard(*tables) -> None:
    """Remove the files that ``materialize`` wrote for these tables. Nothing may read them any more."""
    for df in tables:
        spark = df.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(df._dupewise_folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
