"""Small helpers shared by the operators: reading tables, gapless numbers, bounded Arrow output."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dupewise.session import materialize

# Words are runs of characters other than the ASCII blanks (space, tab, line feed to carriage return).
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named table of a folder, reduced to ``columns`` where given."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def number_within(rows: DataFrame, group: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: 0, 1, 2 ... within each group (none of the group columns null), in no particular order.

    Rows stay where they are: each task's rows are sorted by group and written with their positions, and
    only one count per task and group is added up. A group of any size is spread over all tasks.
    """
    placed = materialize(rows.sortWithinPartitions(*group).withColumn("_pos", F.monotonically_increasing_id()),
                         "numbered").withColumn("_part", F.shiftright("_pos", 33))
    counts = placed.groupBy(*group, "_part").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"),
                          "offsets")
    return (placed.join(offsets, [*group, "_part"])
            .withColumn(out, F.col("_before") + F.col("_pos") - F.col("_first"))
            .drop("_part", "_pos", "_first", "_before"))


def cut_at_budget(rows: DataFrame, budgets: DataFrame, bits: int = 60, step: int = 12) -> DataFrame:
    """(_key, _limit): per key, the rows with ``_h < _limit`` have about the budget in ``_size`` together.

    ``rows`` have ``_key``, ``_size`` and a number ``_h`` of ``bits`` bits; ``budgets`` have ``_key``, the budget
    ``_left``, and two sizes: a bucket of at most ``_least`` isn't split further, nor is one of at most ``_group``
    in the last step. Nothing is sorted: sizes are summed in buckets of ``_h``, and only the bucket in which the
    budget runs out is split into finer ones. What remains there is taken if that comes closer to the budget.
    """
    done = budgets.where(~(F.col("_left") > 0) | F.col("_left").isNull()).select("_key", F.lit(0).cast("long").alias("_limit"))
    state = budgets.where("_left > 0").withColumn("_bucket", F.lit(0).cast("long"))
    shift = bits
    while shift > 0:
        shift -= step
        inside = rows.join(state.select("_key", "_left", "_bucket"), "_key").where(
            F.shiftrightunsigned("_h", shift + step) == F.col("_bucket"))
        bins = (inside.withColumn("_fine", F.shiftrightunsigned("_h", shift)).groupBy("_key", "_left", "_fine")
                .agg(F.sum("_size").alias("_in"), F.count(F.lit(1)).alias("_n")))
        upto = F.sum("_in").over(Window.partitionBy("_key").orderBy("_fine"))
        cut = (bins.withColumn("_upto", upto).where(F.col("_upto") > F.col("_left"))
               .groupBy("_key").agg(F.min_by(F.struct("_fine", "_upto", "_in", "_n"), "_fine").alias("_cut")))
        held = F.col("_cut._in")
        left = F.col("_left") - (F.col("_cut._upto") - held)
        small = (F.col("_cut._n") <= 1) | (held <= F.col("_least")) | F.lit(shift == 0)
        if shift <= step:
            small = small | (held <= F.col("_group"))
        near = F.shiftleft(F.col("_cut._fine") + F.when(2 * left > held, 1).otherwise(0), shift)
        limit = (F.when(F.col("_cut").isNull(), F.shiftleft(F.col("_bucket") + 1, shift + step)).when(small, near))
        state = materialize(state.join(cut, "_key", "left").select(
            "_key", left.alias("_left"), "_least", "_group", F.col("_cut._fine").alias("_bucket"), limit.alias("_limit")), "budgets")
        done = done.union(state.where("_limit IS NOT NULL").select("_key", "_limit"))
        state = state.where("_limit IS NULL").drop("_limit")
        if not state.limit(1).count():
            break
    return done


def text_slices(column: pa.Array, most: int = 500_000) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) of runs of rows with about ``most`` bytes of text; nulls are empty texts.

    Only one run at a time becomes Python strings, so a batch of long texts takes little more than its own size.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(column):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, [t or "" for t in column.slice(start, stop - start).to_pylist()]
        start = stop


def arrow_batches(rows: Iterable[tuple], schema: pa.Schema, size_of, most: int = 8_000_000,
                  most_rows: int = 5_000) -> Iterator[pa.RecordBatch]:
    """Pack row tuples into Arrow batches of about ``most`` bytes, as told by ``size_of(row)``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += size_of(row)
        if size >= most or len(held) >= most_rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def rename_parts(spark: SparkSession, folder: str, suffix: str) -> None:
    """Give the part files that a writer just left in ``folder`` the file suffix of their format."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for status in fs.listStatus(path(folder)):
        name = status.getPath().getName()
        if name.startswith("part-") and name.endswith(".txt"):
            fs.rename(status.getPath(), path(folder, name[: -len(".txt")] + suffix))
