"""Read a folder tree like any other format: ``spark.read.format("drive").load("/mnt/drive")``.

The rows are those of ``filesystem.list_tree`` with a ``hash_value``, so its functions apply to them; ``option("algo", "md5")``
hashes the files. The tree is opened to the depth where there are enough folders for all tasks, and each task walks its own.
Conditions on path, kind and size reach the walk: folders off the wanted path aren't opened, unwanted files aren't read.
"""

from __future__ import annotations

import operator
import os
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import datasource as ds

from dupewise.session import ship_package
from dupewise.sources.filesystem import LISTING_SCHEMA, _hash_files, _list_dirs

_TYPES = {"string": pa.string(), "long": pa.int64(), "double": pa.float64()}
SCHEMA = LISTING_SCHEMA + ", hash_value string"
_ARROW = pa.schema([(name, _TYPES[kind]) for name, kind in (column.split() for column in SCHEMA.split(", "))])
_CHECKS = {ds.EqualTo: operator.eq, ds.GreaterThan: operator.gt, ds.GreaterThanOrEqual: operator.ge, ds.LessThan: operator.lt,
           ds.LessThanOrEqual: operator.le, ds.In: lambda column, values: column.isin(values),
           ds.StringStartsWith: lambda column, start: column.str.startswith(start)}


class Folders(ds.InputPartition):
    """Folders that one task lists, each with or without all below it."""

    def __init__(self, folders: list[tuple[str, bool]]):
        self.folders = folders


class DriveReader(ds.DataSourceReader):
    def __init__(self, root: str, algo: str, tasks: int):
        self.root, self.algo, self.tasks = os.path.abspath(root), algo, tasks
        self.wanted: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Note the conditions that save reading; Spark still applies all of them to the rows."""
        self.wanted = [f for f in filters if type(f) in _CHECKS and f.attribute[0] in ("path", "kind", "size_bytes")]
        return filters

    def _leads_on(self, folder: str) -> bool:
        """Whether wanted paths can lie below a folder."""
        below = folder.rstrip("/") + "/"
        starts = [f.value for f in self.wanted if f.attribute[0] == "path" and isinstance(f, (ds.StringStartsWith, ds.EqualTo))]
        return all(below.startswith(s) or s.startswith(below) for s in starts)

    def _subfolders(self, folder: str) -> list[str]:
        try:
            with os.scandir(folder) as entries:
                found = [e.path for e in entries if e.is_dir(follow_symlinks=False)]
        except OSError:  # the task that lists this folder reports it
            return []
        return [f for f in sorted(found) if self._leads_on(f)]

    def partitions(self) -> list[Folders]:
        opened, level = [], [self.root]
        while level and len(level) < self.tasks:
            opened += level
            level = [below for folder in level for below in self._subfolders(folder)]
        folders = [(f, False) for f in opened] + [(f, True) for f in level]
        return [Folders(folders[i::self.tasks]) for i in range(min(self.tasks, len(folders)))]

    def read(self, partition: Folders) -> Iterator[pa.RecordBatch]:
        for folder, deep in partition.folders:
            waiting = [folder]
            while waiting:
                for rows in _list_dirs(iter([pd.DataFrame({"root": [self.root.rstrip("/")], "path": [waiting.pop()]})])):
                    if deep:
                        waiting += filter(self._leads_on, rows.loc[rows["kind"] == "dir", "path"])
                    for f in self.wanted:
                        rows = rows[_CHECKS[type(f)](rows[f.attribute[0]], f.value).fillna(False).astype(bool)]
                    if len(rows):
                        yield pa.RecordBatch.from_pandas(self._hashed(rows), _ARROW, preserve_index=False)

    def _hashed(self, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(hash_value=None)
        is_file = rows["kind"] == "file"
        if not self.algo or not is_file.any():
            return rows
        return pd.concat([*_hash_files(self.algo)(iter([rows[is_file]])), *([rows[~is_file]] if not is_file.all() else [])])


class DriveSource(ds.DataSource):
    """Options: ``path`` (given to ``load``), ``algo`` (digest of the files, none by default), ``tasks`` (at most so many)."""

    @classmethod
    def name(cls) -> str:
        return "drive"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DriveReader:
        return DriveReader(self.options["path"], self.options.get("algo", ""), int(self.options.get("tasks", 200)))


def register(spark: SparkSession) -> None:
    """Make the format known to a session."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(DriveSource)
