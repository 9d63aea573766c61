"""Intact copies from which lost files can be restored.

A file is lost when a later scan of its library lacks it or shows other content. Each lost content gets the smallest path
that still holds it, so one aggregated row per content meets the lost files, however many copies there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupewise.operators.candidates import hashed_files
from dupewise.operators.duplicates import PAIR
from dupewise.operators.scans import latest_scan_per_path, scanned_rows
from dupewise.session import materialize


def checked_files(entries: DataFrame, library: DataFrame, scan: DataFrame) -> DataFrame:
    """Hashed files with ``problem``: 'missing' or 'changed' by a later scan of their library, NULL for intact ones."""
    seen = latest_scan_per_path(scanned_rows(scan, library)).select(
        "library_id", "full_path", F.col("size_bytes").alias("_size"), F.col("hash_value").alias("_hash"), F.lit(True).alias("_seen"))
    scanned = seen.select("library_id", F.lit(True).alias("_scanned")).distinct()
    files = hashed_files(entries).filter(F.col("size_bytes").isNotNull()).select("id", "library_id", "full_path", *PAIR)
    same = F.col("_size").eqNullSafe(F.col("size_bytes")) & F.coalesce(F.col("_hash") == F.col("hash_value"), F.lit(True))
    problem = F.when(F.col("_scanned") & F.col("_seen").isNull(), "missing").when(F.col("_seen") & ~same, "changed")
    return (files.join(scanned, "library_id", "left").join(seen, ["library_id", "full_path"], "left")
            .select(*files.columns, problem.alias("problem")))


def restore_lost_files(entries: DataFrame, library: DataFrame, archives: DataFrame, scan: DataFrame) -> DataFrame:
    """Every lost file with an intact copy at another path, else an archive member with its content, else no source."""
    files = materialize(checked_files(entries, library, scan), "checked")
    lost, intact = files.filter("problem IS NOT NULL"), files.filter("problem IS NULL")
    wanted = materialize(lost.select(*PAIR).distinct(), "wanted")
    copies = intact.join(wanted, PAIR, "left_semi").select(*PAIR, "full_path")
    first = materialize(copies.groupBy(*PAIR).agg(F.min("full_path").alias("_first")), "first")
    # The second path serves a lost file whose own path another import still shows intact.
    second = (copies.join(first, PAIR).filter(F.col("full_path") != F.col("_first")).groupBy(*PAIR, "_first")
              .agg(F.min("full_path").alias("_second")))
    loose = first.join(second.drop("_first"), PAIR, "left")
    members = (archives.select("library_id", F.col("archive_full_path").alias("full_path"), "member_path",
                               F.col("member_size").alias("size_bytes"), "hash_value")
               .join(wanted, PAIR, "left_semi").join(intact.select("library_id", "full_path").distinct(), ["library_id", "full_path"], "left_semi")
               .groupBy(*PAIR).agg(F.min(F.struct("full_path", "member_path")).alias("_member")))
    sources = materialize(wanted.join(loose, PAIR, "left").join(members, PAIR, "left"), "sources")
    copy = F.when(F.col("_first") != F.col("full_path"), F.col("_first")).otherwise(F.col("_second"))
    return lost.join(sources, PAIR, "left").select(
        "id", "full_path", "size_bytes", "problem", F.coalesce(copy, "_member.full_path").alias("source_path"),
        F.when(copy.isNull(), F.col("_member.member_path")).alias("source_member"))
