"""Storage and catalog-quality reports.

All are aggregations that Spark combines map-side, so a hot group (one library with a third of the rows,
one extension, the '.' folder) is a single partial counter per task. Top-k per group uses a row-number
filter, which Spark plans with a map-side group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dupewise.functions.paths import is_archive_ext, strip_trailing_sep
from dupewise.functions.values import epoch_to_text, epoch_year
from dupewise.operators.candidates import current_files, duplicate_candidates, has_hash
from dupewise.session import materialize


def _sum0(col: str):
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def storage_by_extension(entries: DataFrame) -> DataFrame:
    """Files and bytes per lower-cased extension (NULL its own group)."""
    f = current_files(entries).withColumn("ext", F.lower("ext"))
    return f.groupBy("ext").agg(F.count(F.lit(1)).alias("n_files"), _sum0("size_bytes").alias("total_bytes"),
                                F.count_if(F.col("size_bytes").isNull()).alias("n_unknown_size"))


def storage_by_folder(entries: DataFrame) -> DataFrame:
    """Files and bytes held directly in each folder of each library."""
    f = current_files(entries)
    return f.groupBy("library_id", "parent_path").agg(F.count(F.lit(1)).alias("n_files"),
                                                      _sum0("size_bytes").alias("total_bytes"))


def storage_by_library(entries: DataFrame, library: DataFrame) -> DataFrame:
    """Per library: files, bytes, archives and distinct contents; libraries without files get zeros."""
    f = current_files(entries)
    per = f.groupBy("library_id").agg(
        F.count(F.lit(1)).alias("n_files"), _sum0("size_bytes").alias("total_bytes"),
        F.count_if(F.col("is_archive") == 1).alias("n_archives"),
        F.count_distinct(F.when(has_hash(), F.col("hash_value"))).alias("n_distinct_hashes"))
    lib = library.select("id", "name")
    out = lib.join(per, lib["id"] == per["library_id"], "left")
    return out.select("id", "name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                      for c in ("n_files", "total_bytes", "n_archives", "n_distinct_hashes")])


def catalog_quality_report(entries: DataFrame) -> DataFrame:
    """Per library the defects that limit duplicate detection, over all rows."""
    shared = (entries.groupBy("full_path").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
              .select("full_path", F.lit(1).alias("_shared")))
    e = entries.join(shared, "full_path", "left")
    return e.groupBy("library_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_dir") == 1).alias("n_dirs"),
        F.count_if(F.col("hash_value").isNull()).alias("n_null_hash"),
        F.count_if(F.col("hash_value") == "").alias("n_empty_hash"),
        F.count_if(F.col("size_bytes").isNull()).alias("n_null_size"),
        F.count_if(F.col("mtime").isNull()).alias("n_null_mtime"),
        F.count_if(F.col("mtime") == 0).alias("n_zero_mtime"),
        F.count_if(F.col("_shared") == 1).alias("n_shared_paths"))


def catalog_counts(library: DataFrame, entries: DataFrame, archives: DataFrame) -> DataFrame:
    """Each library with its entry and member row counts (0 when none)."""
    ne = entries.groupBy("library_id").agg(F.count(F.lit(1)).alias("n_entries"))
    nm = archives.groupBy("library_id").agg(F.count(F.lit(1)).alias("n_members"))
    lib = library.select("id", "name", "root_path")
    out = (lib.join(ne, lib["id"] == ne["library_id"], "left").drop("library_id")
           .join(nm, lib["id"] == nm["library_id"], "left").drop("library_id"))
    return out.select("id", "name", "root_path", F.coalesce("n_entries", F.lit(0)).alias("n_entries"),
                      F.coalesce("n_members", F.lit(0)).alias("n_members"))


def size_bucket(size_col: str = "size_bytes"):
    """Largest k with 2^k <= size, computed exactly from the binary digits; -1 for 0 and negatives."""
    s = F.col(size_col)
    return F.when(s > 0, F.length(F.bin(s)) - 1).otherwise(F.lit(-1)).cast("int")


def size_histogram(entries: DataFrame) -> DataFrame:
    """Files and bytes per extension and power-of-two size bucket."""
    f = current_files(entries).filter(F.col("size_bytes").isNotNull())
    f = f.withColumns({"ext": F.lower("ext"), "bucket": size_bucket()})
    return f.groupBy("ext", "bucket").agg(F.count(F.lit(1)).alias("n_files"),
                                          F.sum("size_bytes").alias("total_bytes"))


def mtime_year_profile(entries: DataFrame) -> DataFrame:
    """Files and bytes per library and UTC year of last modification."""
    f = current_files(entries).withColumn("year", epoch_year("mtime"))
    return f.groupBy("library_id", "year").agg(F.count(F.lit(1)).alias("n_files"),
                                               _sum0("size_bytes").alias("total_bytes"))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group; Spark limits each group map-side before shuffling."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


def largest_files(entries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest files of each library, ties by smaller id."""
    f = current_files(entries).filter(F.col("size_bytes").isNotNull())
    top = top_k_per_group(f, ["library_id"], [F.col("size_bytes").desc(), F.col("id").asc()], k, "size_rank")
    return top.select("library_id", "size_rank", "id", "full_path", "size_bytes")


def files_needing_hash(entries: DataFrame) -> DataFrame:
    """Unhashed files whose size equals another file's: the only ones worth hashing."""
    f = current_files(entries).filter(F.col("size_bytes").isNotNull())
    sizes = f.groupBy("size_bytes").agg(F.count(F.lit(1)).alias("n_same_size")).filter(F.col("n_same_size") >= 2)
    unhashed = f.filter(~has_hash())
    return unhashed.join(materialize(sizes, "keys"), "size_bytes").select("id", "library_id", "full_path", "size_bytes", "n_same_size")


def case_insensitive_path_collisions(entries: DataFrame) -> DataFrame:
    """Paths of one library that differ only by letter case."""
    g = entries.withColumn("path_lower", F.lower("full_path")).groupBy("library_id", "path_lower").agg(
        F.count_distinct("full_path").alias("n_variants"), F.count(F.lit(1)).alias("n_rows"))
    return g.filter(F.col("n_variants") >= 2)


def reimported_roots(library: DataFrame, entries: DataFrame, sep: str = "/") -> DataFrame:
    """Roots imported as several libraries, with the number of paths that two of them repeat."""
    roots = library.select(F.col("id").alias("library_id"), strip_trailing_sep("root_path", sep).alias("root"))
    multi = (roots.groupBy("root").agg(F.sort_array(F.collect_list("library_id")).alias("library_ids"),
                                       F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") >= 2).drop("_n"))
    lib_root = roots.join(multi.select("root"), "root", "left_semi")
    paths = (entries.select("library_id", "full_path").join(lib_root, "library_id")
             .groupBy("root", "full_path").agg(F.count_distinct("library_id").alias("_libs"))
             .filter(F.col("_libs") >= 2)
             .groupBy("root").agg(F.count(F.lit(1)).alias("n_shared_paths")))
    out = multi.join(paths, "root", "left")
    return out.select("root", "library_ids", F.coalesce("n_shared_paths", F.lit(0)).alias("n_shared_paths"))


def snapshot_diff(entries: DataFrame, old_library: int, new_library: int) -> DataFrame:
    """Label each path of two imports of one root added, removed, modified or unchanged."""
    def side(lib: int, tag: str) -> DataFrame:
        rows = entries.filter((F.col("library_id") == lib) & (F.col("is_dir") == 0))
        best = rows.groupBy("full_path").agg(F.max(F.struct("id", "size_bytes", "hash_value", "mtime")).alias("b"))
        return best.select("full_path", *[F.col(f"b.{c}").alias(f"{tag}_{c}")
                                          for c in ("id", "size_bytes", "hash_value", "mtime")])

    old, new = side(old_library, "old"), side(new_library, "new")
    j = old.join(new, "full_path", "full_outer")
    same = (F.col("old_size_bytes").eqNullSafe(F.col("new_size_bytes"))
            & F.col("old_hash_value").eqNullSafe(F.col("new_hash_value"))
            & F.col("old_mtime").eqNullSafe(F.col("new_mtime")))
    status = (F.when(F.col("old_id").isNull(), "added").when(F.col("new_id").isNull(), "removed")
              .when(same, "unchanged").otherwise("modified"))
    return j.select("full_path", status.alias("status"), "old_id", "new_id")


def classify_archives(entries: DataFrame, compound_exts: bool = False) -> DataFrame:
    """Archive flag by extension alone, and whether it agrees with the stored flag.

    A name like 'x.tar.gz' has extension 'gz' and is not an archive unless ``compound_exts`` is set.
    """
    flag = is_archive_ext("ext")
    if compound_exts:
        flag = F.greatest(flag, F.lower("name").endswith(".tar.gz").cast("int"))
    return entries.select("id", "ext", flag.alias("is_archive_by_ext"),
                          (flag == F.col("is_archive")).cast("int").alias("agrees"))


def format_mtime(entries: DataFrame) -> DataFrame:
    """Modification times as UTC ISO text truncated to seconds."""
    return entries.select("id", "mtime", epoch_to_text("mtime").alias("mtime_iso"))


def parse_ext_list(spec: str) -> list[str]:
    """'.mp3, .WAV' -> ['mp3', 'wav']: split at commas, trim, drop one leading dot, lower-case."""
    out = []
    for item in spec.split(","):
        item = item.strip()
        if item.startswith("."):
            item = item[1:]
        if item:
            out.append(item.lower())
    return out


def filter_extensions(entries: DataFrame, exts: Sequence[str]) -> DataFrame:
    """Archives plus loose files with the listed extensions, before hashing."""
    f = entries.filter(F.col("is_dir") == 0)
    keep = (F.col("is_archive") == 1) | F.coalesce(F.lower("ext").isin(list(exts)), F.lit(False))
    return f.filter(keep).select("id", "full_path", "ext", "is_archive")


def duplicate_savings(entries: DataFrame, plan: DataFrame) -> DataFrame:
    """Per library and overall: hashed files, flagged files, their ratio and the reclaimable bytes."""
    hashed = duplicate_candidates(entries).groupBy("library_id").agg(F.count(F.lit(1)).alias("hashed_files"))
    flagged = (plan.filter(F.col("delete_flag") == 1).groupBy("library_id")
               .agg(F.count(F.lit(1)).alias("flagged_files"), F.sum("bytes_to_free").alias("reclaimable_bytes")))
    per = hashed.join(flagged, "library_id", "left").select(
        "library_id", "hashed_files", F.coalesce("flagged_files", F.lit(0)).alias("flagged_files"),
        F.coalesce("reclaimable_bytes", F.lit(0)).cast("bigint").alias("reclaimable_bytes"))
    overall = per.agg(F.lit(None).cast("bigint").alias("library_id"),
                      F.sum("hashed_files").cast("bigint").alias("hashed_files"),
                      F.sum("flagged_files").cast("bigint").alias("flagged_files"),
                      F.sum("reclaimable_bytes").cast("bigint").alias("reclaimable_bytes"))
    both = per.unionByName(overall)
    ratio = (F.col("flagged_files").cast("double") / F.col("hashed_files").cast("double"))
    return both.select("library_id", "hashed_files", "flagged_files",
                       F.when(F.col("hashed_files") > 0, ratio).alias("duplicate_ratio"), "reclaimable_bytes")
