"""Entries brought to one digest algorithm from the present bytes of their files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dupewise.operators.candidates import duplicate_candidates, has_hash
from dupewise.operators.duplicates import PAIR
from dupewise.session import materialize

ALGO = "md5"


def lacks_digest() -> Column:
    """A file without a hash by the common algorithm."""
    known = has_hash() & F.coalesce(F.col("hash_algo") == ALGO, F.lit(False))
    return (F.col("is_dir") == 0) & ~known


def rehash(entries: DataFrame, contents: DataFrame) -> DataFrame:
    """The entries with hash and size renewed where the digest is lacking and the bytes are at hand; adds ``rehashed``.

    Only digests are joined, never the contents.
    """
    fresh = contents.filter(F.col("content").isNotNull()).select(
        F.col("entry_id").alias("id"), F.md5("content").alias("_hash"), F.octet_length("content").cast("bigint").alias("_size"))
    done = F.col("_hash").isNotNull() & lacks_digest()
    rows = entries.join(fresh, "id", "left").withColumn("rehashed", done)
    new = {"hash_algo": F.lit(ALGO), "hash_value": F.col("_hash"), "size_bytes": F.col("_size")}
    return rows.select(*[F.when(F.col("rehashed"), new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in entries.columns], "rehashed")


def found_copies(rehashed: DataFrame) -> DataFrame:
    """Rehashed files that can be duplicates, with the number of files and libraries that hold their content."""
    files = materialize(duplicate_candidates(rehashed.select("id", "library_id", "full_path", "is_dir", *PAIR, "rehashed")), "candidates")
    own = files.filter("rehashed")
    # One row per content and library first, so that a content very many files share is counted within the tasks.
    counts = (files.groupBy(*PAIR, "library_id").agg(F.count(F.lit(1)).alias("_n")).groupBy(*PAIR)
              .agg(F.sum("_n").alias("n_copies"), F.count(F.lit(1)).alias("n_libraries")))
    counts = materialize(counts.join(own.select(*PAIR).distinct(), PAIR, "left_semi"), "copies")
    return own.join(counts, PAIR).select("id", "full_path", *PAIR, "n_copies", "n_libraries")


def without_digest(entries: DataFrame) -> DataFrame:
    """Per library the number of files still without a digest by the common algorithm."""
    return entries.groupBy("library_id").agg(F.count_if(lacks_digest()).alias("n_files")).filter("n_files > 0")
