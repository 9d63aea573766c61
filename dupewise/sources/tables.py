"""Read the catalog tables.

A catalog folder holds one Parquet table per relation (``library.parquet``, ``entries.parquet`` ...). Jobs that
write to it add versions (``entries/version=...``); the newest complete version then takes the table's place.
Columns are selected by name and cast to the declared types, so a reordered or widened file still loads
and Catalyst can prune every column a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupewise.plans.versions import latest_version

# Declared column types of each catalog relation, in column order.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "library": [("id", "bigint"), ("name", "string"), ("root_path", "string"), ("note", "string"),
                ("created_at", "string")],
    "folder_rules": [("rule_rank", "int"), ("exact_folder", "string"), ("under_prefix", "string")],
    "entries": [("id", "bigint"), ("library_id", "bigint"), ("full_path", "string"), ("parent_path", "string"),
                ("name", "string"), ("ext", "string"), ("is_dir", "int"), ("is_archive", "int"),
                ("size_bytes", "bigint"), ("mtime", "double"), ("hash_algo", "string"),
                ("hash_value", "string"), ("extra_meta", "string")],
    "archives": [("id", "bigint"), ("library_id", "bigint"), ("archive_full_path", "string"),
                 ("archive_entry_id", "bigint"), ("member_path", "string"), ("member_size", "bigint"),
                 ("member_mtime", "double"), ("hash_algo", "string"), ("hash_value", "string"),
                 ("extra_meta", "string")],
    "listings": [("archive_path", "string"), ("listing", "string")],
    "scan_csv": [("csv_file", "string"), ("root_path", "string"), ("full_path", "string"),
                 ("parent_path", "string"), ("name", "string"), ("ext", "string"), ("is_dir", "string"),
                 ("is_archive", "string"), ("size_bytes", "string"), ("mtime_iso", "string"),
                 ("hash_algo", "string"), ("hash_value", "string")],
    "file_texts": [("entry_id", "bigint"), ("full_path", "string"), ("content", "binary")],
    "approvals": [("approval_id", "bigint"), ("entry_id", "bigint"), ("reviewer", "string"),
                  ("decision", "string"), ("decided_at", "timestamp"), ("received_at", "timestamp"),
                  ("note", "string")],
    "outcomes": [("entry_id", "bigint"), ("full_path", "string"), ("attempted_at", "timestamp"),
                 ("status", "string"), ("error_msg", "string"), ("reported_at", "timestamp")],
}


def ddl(name: str) -> str:
    """Spark DDL of a catalog relation, for stream sources and empty frames."""
    return ", ".join(f"{col} {typ}" for col, typ in SCHEMAS[name])


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """The newest written version of a relation, or its plain table where none was written."""
    base = f"{data_dir.rstrip('/')}/{name}"
    return latest_version(spark, base) or f"{base}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One catalog relation with its declared column names and types."""
    return conform(spark.read.parquet(table_path(spark, data_dir, name)), name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a relation's declared columns by name, cast to the declared types."""
    return df.select([F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


class Catalog:
    """Lazy access to the relations of one catalog folder.

    A relation keeps the version it had when first asked for, also when the same job writes a newer one.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._paths: dict[str, str] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            if name not in self._paths:
                self._paths[name] = table_path(self.spark, self.data_dir, name)
            return conform(self.spark.read.parquet(self._paths[name]), name)
        raise AttributeError(name)
