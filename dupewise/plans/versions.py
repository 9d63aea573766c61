"""Versioned tables.

Parquet has no UPDATE, and overwriting a folder that the same job reads destroys it. Every derived table
(report, ranking, plan, approved plan, merged catalog) is therefore written as a new version folder
``<table>/version=<UTC stamp>-<id>``; readers take the greatest version. Nothing is ever overwritten.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """(file system, path) of a location, as Hadoop objects."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Version folder names of a table, oldest first."""
    fs, hpath = file_system(spark, table_dir)
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
    return sorted(n for n in names if n.startswith("version="))


def new_version_path(table_dir: str, label: str | None = None) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    suffix = label or uuid.uuid4().hex[:8]
    return f"{table_dir.rstrip('/')}/version={stamp}-{suffix}"


def write_version(df: DataFrame, table_dir: str, label: str | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table; return its folder. Earlier versions stay untouched."""
    path = new_version_path(table_dir, label)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest version that was written to its end; a stopped job leaves its folder without the mark."""
    for name in reversed(list_versions(spark, table_dir)):
        fs, mark = file_system(spark, f"{table_dir.rstrip('/')}/{name}/_SUCCESS")
        if fs.exists(mark):
            return f"{table_dir.rstrip('/')}/{name}"
    return None


def last_used_id(spark: SparkSession, data_dir: str, table: str) -> int:
    """The greatest id that a reset catalog had handed out for a table; 0 without a reset."""
    kept = latest_version(spark, f"{data_dir.rstrip('/')}/id_sequences")
    row = spark.read.parquet(kept).filter(f"table_name = '{table}'").first() if kept else None
    return int(row["next_id"]) - 1 if row else 0


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = latest_version(spark, table_dir)
    return spark.read.parquet(path) if path else None
