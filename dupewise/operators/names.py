"""File names that differ by a typo or a copy mark.

Names are compared without comparing all with all: two stems are one typo apart exactly if leaving out one character of
one or both gives the same text at matching places. So each stem is listed under itself and under every text with one
character left out, and only names listed together meet. The places and characters left out tell the kind of typo, which
makes a further comparison needless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupewise.operators.candidates import file_rows
from dupewise.session import materialize

KEY = ["ext", "digits", "stem"]


def name_keys(names: DataFrame) -> DataFrame:
    """Add ``stem``, ``ext`` and ``digits``: the name in lower case, parted at its last dot, without one copy mark."""
    parted = r"(?s)^(.+)\.([^.]+)\z"
    whole = F.regexp_extract("name", parted, 1) == ""
    stem = F.lower(F.when(whole, F.col("name")).otherwise(F.regexp_extract("name", parted, 1)))
    return (names.withColumns({"stem": stem, "ext": F.when(whole, "").otherwise(F.lower(F.regexp_extract("name", parted, 2)))})
            .withColumn("stem", F.when(F.col("stem").rlike(r"(?s)^copy of ."), F.expr("substring(stem, 9)"))
                        .otherwise(F.regexp_replace("stem", r"(?s)(?<=.)( - copy| \([0-9]+\))\z", "")))
            .withColumn("digits", F.regexp_replace("stem", "[^0-9]", "")))


def typo_pairs(stems: DataFrame) -> DataFrame:
    """``ext, digits, stem, other`` of distinct stems one typo apart, both ways round.

    A typo is one character added, dropped or replaced, or two neighbours swapped. Extensions and digits are equal.
    """
    cut = F.expr("transform(sequence(1, length(stem), 1), i -> struct("
                 "concat(substring(stem, 1, i - 1), substring(stem, i + 1)) AS text, i AS place, substring(stem, i, 1) AS char))")
    whole = F.struct(F.col("stem").alias("text"), F.lit(0).alias("place"), F.lit("").alias("char"))
    listed = materialize(stems.withColumn("v", F.explode(F.concat(F.array(whole), cut)))
                         .select(*KEY, F.xxhash64("ext", "digits", "v.text").alias("under"), "v.*"), "name-parts")
    a, b = listed.alias("a"), listed.alias("b")
    one_added = (F.col("a.place") == 0) != (F.col("b.place") == 0)
    replaced = (F.col("a.place") == F.col("b.place")) & (F.col("a.place") > 0)
    swapped = (F.abs(F.col("a.place") - F.col("b.place")) == 1) & (F.col("a.char") == F.col("b.char"))
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("under", "text", "ext", "digits")]
    return (a.join(b, [*same, F.col("a.stem") != F.col("b.stem"), one_added | replaced | swapped])
            .select("a.ext", "a.digits", "a.stem", F.col("b.stem").alias("other")).distinct())


def similar_names(entries: DataFrame) -> DataFrame:
    """Pairs of file names whose stems are equal (``distance`` 0) or one typo apart (1), with the files of each name."""
    names = materialize(name_keys(file_rows(entries).groupBy("name").agg(F.count(F.lit(1)).alias("files"))), "names")
    typos = typo_pairs(names.select(*KEY).distinct()).withColumn("distance", F.lit(1))
    alike = names.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*KEY, F.col("stem").alias("other"), F.lit(0).alias("distance"))
    pairs = materialize(typos.union(alike), "stem-pairs")
    left = names.select(*KEY, F.col("name").alias("name_a"), F.col("files").alias("files_a"))
    right = names.select("ext", "digits", F.col("stem").alias("other"), F.col("name").alias("name_b"), F.col("files").alias("files_b"))
    return (left.join(pairs, KEY).join(right, ["ext", "digits", "other"]).filter(F.col("name_a") < F.col("name_b"))
            .select("name_a", "name_b", "distance", "files_a", "files_b"))
