"""Keyed tables that take small changes without being rewritten.

A table is a folder of versions; the newest complete one is its base. Changes are appended as small files in a folder of
their own for each base version. Readers lay them over the base: of the rows with one key, that with the greatest order
columns counts. So a change that is written twice, or late, alters nothing. ``compact`` writes base and changes as a new
version, from which further changes start; a compaction that is interrupted leaves an unfinished version that nobody reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupewise.plans.versions import file_system, latest_version, write_version


class KeyedTable:
    """A versioned table with one row per key and changes laid over it."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], order: Sequence[str]):
        self.spark, self.folder, self.keys, self.order = spark, folder.rstrip("/"), list(keys), list(order)

    def _changes(self) -> str:
        base = latest_version(self.spark, self.folder)
        return f"{self.folder}/changes/{base.rsplit('/', 1)[1] if base else 'none'}"

    def upsert(self, rows: DataFrame) -> None:
        """Append changed rows. They may have some of the table's columns only; the others keep their values."""
        rows.write.mode("append").parquet(self._changes())

    def changes(self) -> DataFrame | None:
        """Since the last compaction, the change that counts for each key."""
        fs, path = file_system(self.spark, self._changes())
        if not fs.exists(path) or not any(s.getPath().getName().startswith("part-") for s in fs.listStatus(path)):
            return None
        found = self.spark.read.parquet(self._changes())
        rest = [c for c in found.columns if c not in (*self.keys, *self.order)]
        best = F.max(F.struct(*self.order, *rest)).alias("change")
        return found.groupBy(*self.keys).agg(best)

    def read(self, add_new: bool = True) -> DataFrame | None:
        """Base and changes together; without ``add_new``, changes of keys that the base lacks are left out."""
        base, changed = latest_version(self.spark, self.folder), self.changes()
        if not base:
            return changed and changed.select(*self.keys, "change.*")
        rows = self.spark.read.parquet(base)
        if changed is None:
            return rows
        fields = changed.schema["change"].dataType.names
        newer = F.col("change").isNotNull() & (F.col(self.order[0]).isNull() | (
            F.struct(*[F.col(f"change.{c}") for c in self.order]) >= F.struct(*self.order)))
        merged = rows.join(changed, self.keys, "full" if add_new else "left")
        return merged.select([F.when(newer, F.col(f"change.{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c)
                              for c in rows.columns])

    def compact(self, most_files: int = 0, add_new: bool = True) -> bool:
        """Write base and changes as the next version if there are more than ``most_files`` files of changes."""
        fs, path = file_system(self.spark, self._changes())
        if not fs.exists(path) or sum(s.getPath().getName().startswith("part-") for s in fs.listStatus(path)) <= most_files:
            return False
        write_version(self.read(add_new), self.folder)
        return True
