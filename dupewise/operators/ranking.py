"""Folder preference, path metrics and the ranking that picks the copy to keep.

``ROW_NUMBER() OVER (PARTITION BY hash_value ...)`` would send a whole duplicate group to one task, and one
content (placeholder cover art, the empty file) can hold a large share of all rows. ``number_rows`` computes
the same numbering without that: it range-partitions on the full sort key, so a hot group spans many
partitions, numbers rows inside each partition, and adds the counts of the group's rows in earlier
partitions. Only a per-(partition, group) count table is aggregated; no task ever holds a whole group.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dupewise.functions.paths import count_char
from dupewise.session import materialize, work_dir

# Preference given to folders that no rule matches.
UNMATCHED_RANK = 99


def with_folder_priority(df: DataFrame, folder_rules: DataFrame, folder: str = "folder_path", sep: str = "/",
                         out: str = "pref_rank") -> DataFrame:
    """Add the smallest rank of a rule whose exact folder equals ``folder`` (case-sensitive) or whose prefix starts
    it (ASCII letters without case, every other character literally); else 99.

    Prefixes end in the separator, so each is one of a folder's ancestors, and any number of rules is matched
    by joining the distinct folders to them on equality.
    """
    lower = lambda c: F.translate(c, string.ascii_uppercase, string.ascii_lowercase)
    parts = F.split(lower(F.col("_f")), re.escape(sep))
    above = F.when(F.size(parts) > 1, F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1),
        lambda i: F.concat(F.lit("under:"), F.array_join(F.slice(parts, 1, i), sep), F.lit(sep))))
    asked = F.concat(F.array(F.concat(F.lit("is:"), "_f")), F.coalesce(above, F.array().cast("array<string>")))
    folders = df.select(F.col(folder).alias("_f")).filter(F.col("_f").isNotNull()).distinct()
    rules = (folder_rules.select("rule_rank", F.concat(F.lit("is:"), "exact_folder").alias("_rule"))
             .union(folder_rules.select("rule_rank", F.concat(F.lit("under:"), lower(F.col("under_prefix")))))
             .groupBy("_rule").agg(F.min("rule_rank").alias("_rank")))
    # Written first, so that the join can split a folder that holds very many files.
    ranks = materialize(folders.withColumn("_rule", F.explode(asked)).join(rules, "_rule")
                        .groupBy("_f").agg(F.min("_rank").alias("_rank")), "folder-ranks")
    return (df.join(ranks, df[folder] == ranks["_f"], "left")
            .withColumn(out, F.coalesce("_rank", F.lit(UNMATCHED_RANK)).cast("int")).drop("_f", "_rank"))


def path_metrics(folder: Column | str, sep: str = "/") -> tuple[Column, Column]:
    """(depth, path_len): separator count and length in characters (code points)."""
    folder = F.col(folder) if isinstance(folder, str) else folder
    return count_char(folder, sep), F.length(folder).cast("int")


def number_rows(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
                out_col: str = "rn", num_partitions: int | None = None,
                group_totals: dict[str, str] | None = None) -> DataFrame:
    """Number rows 1..n within each group in the given order, without gathering a group in one task.

    With no ``group_cols`` the whole frame is numbered 1..n, which gives new contiguous ids.
    ``order_cols`` should give a total order within each group (end with a unique key); rows still tied
    get distinct numbers in an arbitrary order. ``group_totals`` maps output names to columns summed over
    each group (``"*"`` counts rows); they ride along with the numbering at no extra shuffle.
    """
    spark = df.sparkSession
    keys = [F.col(c) if isinstance(c, str) else c for c in (*group_cols, *order_cols)]
    part, pos = "_nr_part", "_nr_pos"
    totals = group_totals or {}
    # Positions depend on how the range split fell in this run; writing the placed rows once to the
    # shared work folder pins that placement, so the counts and the rows joined to them agree, also when
    # a task is retried or an executor is lost later.
    folder = work_dir(spark, "numbered")
    # Without a fixed count adaptive execution sizes the range partitions; merging neighbours keeps order.
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    (ranged.sortWithinPartitions(*keys)
       .withColumn(pos, F.monotonically_increasing_id())
       .write.parquet(folder + "/placed"))
    placed = spark.read.parquet(folder + "/placed").withColumn(part, F.shiftright(F.col(pos), 33).cast("int"))
    sums = [(F.count(F.lit(1)) if c == "*" else F.sum(c)).alias(f"_nr_sum_{name}") for name, c in totals.items()]
    counts = (placed.groupBy(*group_cols, part)
              .agg(F.min(pos).alias("_nr_first"), F.count(F.lit(1)).alias("_nr_count"), *sums))
    # One row per (group, partition): a hot group contributes at most one row per partition here.
    earlier = Window.partitionBy(*group_cols).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = counts.withColumn("_nr_offset", F.coalesce(F.sum("_nr_count").over(earlier), F.lit(0)))
    offsets = offsets.withColumns({name: F.sum(f"_nr_sum_{name}").over(whole) for name in totals})
    offsets = offsets.drop("_nr_count", *[f"_nr_sum_{name}" for name in totals])
    numbered = placed.join(offsets, [*group_cols, part])
    rn = (F.col("_nr_offset") + F.col(pos) - F.col("_nr_first") + 1).cast("bigint")
    return numbered.withColumn(out_col, rn).drop(part, pos, "_nr_first", "_nr_offset")


def add_rank_columns(df: DataFrame, rules: DataFrame, sep: str = "/") -> DataFrame:
    """pref_rank, depth and path_len from ``folder_path``."""
    depth, path_len = path_metrics("folder_path", sep)
    return with_folder_priority(df, rules, sep=sep).withColumns({"depth": depth, "path_len": path_len})


RANK_ORDER = ["pref_rank", "depth", "path_len", "folder_path", "filename"]
