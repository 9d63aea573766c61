"""Archive members against the catalog: content matches, orphans, links and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupewise.functions.paths import member_ext
from dupewise.operators.candidates import duplicate_candidates, has_hash
from dupewise.session import materialize

PAIR = ["size_bytes", "hash_value"]
ARCHIVE = ["library_id", "archive_full_path"]


def hashed_members(archives: DataFrame) -> DataFrame:
    """Members with a usable hash and size, with ``size_bytes`` naming the member size."""
    return (archives.filter(has_hash() & F.col("member_size").isNotNull())
            .withColumn("size_bytes", F.col("member_size")))


def loose_files(entries: DataFrame) -> DataFrame:
    """Duplicate candidates that are not archives themselves."""
    return duplicate_candidates(entries).filter(F.col("is_archive") == 0)


def candidate_duplicates(entries: DataFrame, archives: DataFrame) -> DataFrame:
    """Loose files and members sharing size and extension: cheap candidates before hashing."""
    files = (entries.filter((F.col("is_dir") == 0) & (F.col("is_archive") == 0))
             .select(F.lit("entry").alias("source"), F.col("id").alias("row_id"), "size_bytes",
                     F.lower("ext").alias("ext")))
    members = archives.select(F.lit("member").alias("source"), F.col("id").alias("row_id"),
                              F.col("member_size").alias("size_bytes"), member_ext("member_path").alias("ext"))
    items = files.unionByName(members).filter(F.col("size_bytes").isNotNull() & F.col("ext").isNotNull())
    counts = items.groupBy("size_bytes", "ext").agg(F.count(F.lit(1)).alias("n_items")).filter(F.col("n_items") >= 2)
    return items.join(materialize(counts, "keys"), ["size_bytes", "ext"]).select("source", "row_id", "size_bytes", "ext", "n_items")


def member_duplicates(archives: DataFrame) -> DataFrame:
    """Members whose size and hash occur in at least two distinct archives."""
    m = hashed_members(archives)
    n = (m.select(*PAIR, *ARCHIVE).distinct().groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_archives"))
         .filter(F.col("n_archives") >= 2))
    return m.join(materialize(n, "keys"), PAIR).select("id", "archive_full_path", "member_path", "n_archives")


def members_matching_loose_files(archives: DataFrame, entries: DataFrame) -> DataFrame:
    """Every (member, loose file) pair with equal size and hash: content already extracted elsewhere."""
    m = hashed_members(archives).select(F.col("id").alias("member_id"), "archive_full_path", "member_path", *PAIR)
    f = loose_files(entries).select(F.col("id").alias("entry_id"), "full_path", *PAIR)
    return m.join(f, PAIR).select("member_id", "archive_full_path", "member_path", "entry_id", "full_path",
                                  "size_bytes")


def fully_extracted_archives(archives: DataFrame, entries: DataFrame) -> DataFrame:
    """Archives whose every member exists as a loose file with the same content."""
    f = loose_files(entries).select(*PAIR).distinct().withColumn("_found", F.lit(1))
    m = archives.withColumn("size_bytes", F.col("member_size"))
    usable = has_hash() & F.col("member_size").isNotNull()
    j = m.join(f, PAIR, "left")
    g = j.groupBy(*ARCHIVE).agg(F.count(F.lit(1)).alias("n_members"),
                                F.count_if(usable & (F.col("_found") == 1)).alias("n_matched"),
                                F.sum("member_size").alias("member_bytes"))
    return g.filter(F.col("n_members") == F.col("n_matched")).select(*ARCHIVE, "n_members", "member_bytes")


def _catalogued_archives(entries: DataFrame) -> DataFrame:
    return entries.select("library_id", F.col("full_path").alias("archive_full_path")).distinct()


def orphan_members(archives: DataFrame, entries: DataFrame) -> DataFrame:
    """Archives whose members remain though no entry of the library has the archive's path."""
    orphans = archives.join(_catalogued_archives(entries), ARCHIVE, "left_anti")
    return orphans.groupBy(*ARCHIVE).agg(F.count(F.lit(1)).alias("n_members"),
                                         F.coalesce(F.sum("member_size"), F.lit(0)).alias("member_bytes"))


def link_members(archives: DataFrame, entries: DataFrame) -> DataFrame:
    """Each member's link to the catalog entry of its archive (greatest id among matches; NULL if none)."""
    arch = (entries.filter(F.col("is_archive") == 1)
            .groupBy("library_id", F.col("full_path").alias("archive_full_path"))
            .agg(F.max("id").alias("_entry")))
    j = archives.join(arch, ARCHIVE, "left")
    return j.select(*[F.col("_entry").alias("archive_entry_id") if c == "archive_entry_id" else F.col(c)
                      for c in archives.columns])


def catalog_key_check(library: DataFrame, entries: DataFrame, archives: DataFrame) -> DataFrame:
    """One row per broken reference: unknown library, dangling or mismatched archive link, missing archive."""
    lib_ids = library.select(F.col("id").alias("library_id")).distinct()
    bad_lib_entries = entries.join(lib_ids, "library_id", "left_anti").select(
        F.lit("entries").alias("table_name"), F.col("id").alias("row_id"), F.lit("unknown library").alias("problem"))
    bad_lib_members = archives.join(lib_ids, "library_id", "left_anti").select(
        F.lit("archives").alias("table_name"), F.col("id").alias("row_id"), F.lit("unknown library").alias("problem"))
    linked = archives.filter(F.col("archive_entry_id").isNotNull())
    targets = entries.select(F.col("id").alias("archive_entry_id"), F.col("full_path").alias("_target"))
    lj = linked.join(targets, "archive_entry_id", "left")
    dangling = lj.filter(F.col("_target").isNull()).select(
        F.lit("archives").alias("table_name"), F.col("id").alias("row_id"),
        F.lit("unknown archive entry").alias("problem"))
    mismatch = lj.filter(F.col("_target").isNotNull() & (F.col("_target") != F.col("archive_full_path"))).select(
        F.lit("archives").alias("table_name"), F.col("id").alias("row_id"),
        F.lit("archive path mismatch").alias("problem"))
    missing = archives.join(_catalogued_archives(entries), ARCHIVE, "left_anti").select(
        F.lit("archives").alias("table_name"), F.col("id").alias("row_id"),
        F.lit("archive not in catalog").alias("problem"))
    return bad_lib_entries.unionByName(bad_lib_members).unionByName(dangling).unionByName(mismatch) \
        .unionByName(missing)


def member_hash_coverage(archives: DataFrame) -> DataFrame:
    """Per library: members, members with a usable hash and size, and that share (the limit on matching
    members to loose files by content)."""
    usable = has_hash() & F.col("member_size").isNotNull()
    g = archives.groupBy("library_id").agg(F.count(F.lit(1)).alias("n_members"),
                                           F.count_if(usable).alias("n_hashed"),
                                           F.count_distinct("archive_full_path").alias("n_archives"))
    return g.select("library_id", "n_archives", "n_members", "n_hashed",
                    (F.col("n_hashed").cast("double") / F.col("n_members")).alias("hashed_share"))


class CatalogKeyError(RuntimeError):
    """An import produced rows that point at unknown libraries or unknown archive entries."""


def assert_catalog_keys(library: DataFrame, entries: DataFrame, archives: DataFrame) -> None:
    """Raise when any given row names an unknown library or a dangling archive link.

    Import jobs pass only the rows they add, so existing defects are reported by ``catalog_key_check``
    without blocking new imports.
    """
    bad = (catalog_key_check(library, entries, archives)
           .filter(F.col("problem").isin("unknown library", "unknown archive entry")).limit(5).collect())
    if bad:
        raise CatalogKeyError("; ".join(f"{r['table_name']} {r['row_id']}: {r['problem']}" for r in bad))


def duplicate_archive_members(archives: DataFrame) -> DataFrame:
    """Members listed more than once in one archive (same path), a sign of a doubled listing."""
    return (archives.groupBy(*ARCHIVE, "member_path").agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") >= 2))
