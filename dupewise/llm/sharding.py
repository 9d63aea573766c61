"""Sharding by a k-d tree: shards of equal bytes that hold similar documents.

The documents are split at the weighted median of the dimension in which they spread most, then each half again,
until the leaves have the wanted size. Medians come from histograms that are refined only around the median, so
rows are never sorted and no node is ever gathered. Copies of a text stay in one shard, since their dimensions
are equal and ties are ordered by text; only a group of copies that outweighs its share of a shard is divided.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dupewise.llm.frames import cut_at_budget, number_within
from dupewise.session import materialize


def byte_size(text: str) -> Column:
    """Bytes of a text in UTF-8 and one more for its end; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def category(column: str) -> Column:
    """A stable place between 0 and 1 for each value of a text column, so that it can be a dimension."""
    return F.crc32(F.coalesce(F.col(column), F.lit("")).cast("binary")) / float(2**32)


def tree_shards(docs: DataFrame, dimensions: Mapping[str, Column], shards: int | None = None,
                target_bytes: int = 1 << 30, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row; slots count from 0 in each shard.

    Without ``shards``, there are as many as shards of ``target_bytes`` need. Dimensions are numeric; null counts
    as their smallest value. Shards differ by a few thousandths of their bytes, or by one document or group of
    copies of up to 2 % of a shard. Rows equal in id and text always share a shard.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    names = [f"_d{i}" for i in range(len(dimensions))]
    rows = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), byte_size(text).alias("_size"), F.crc32(body).alias("text_crc32"),
        F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 28), 12).bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), 52)).alias("_tie"),
        F.lit(0).alias("_key"), *[c.cast("double").alias(n) for n, c in zip(names, dimensions.values())]), "sized")
    spread = [F.max(n).alias(f"{n}b") for n in names] + [F.min(n).alias(f"{n}a") for n in names]
    total = rows.agg(F.sum("_size").alias("size"), *spread).first()
    if shards is None:
        shards = max(1, math.ceil((total["size"] or 0) / target_bytes))
    whole = {n: max((total[f"{n}b"] or 0.0) - (total[f"{n}a"] or 0.0), 1e-300) for n in names}
    leaf = (total["size"] or 0) / shards
    nodes = docs.sparkSession.createDataFrame([(0, shards)], "_key int, leaves int")
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        first = F.floor(F.col("leaves") / 2).cast("int")
        ranges = rows.groupBy("_key").agg(F.sum("_size").alias("_all"), *spread)
        # The dimension in which the node is widest, against the width of all documents.
        widest = F.greatest(*[F.struct(((F.col(f"{n}b") - F.col(f"{n}a")) / whole[n]).alias("w"), F.lit(i).alias("i"),
                                       F.col(f"{n}a").alias("a"), F.col(f"{n}b").alias("b")) for i, n in enumerate(names)],
                            F.struct(F.lit(-1.0).alias("w"), F.lit(0).alias("i"), F.lit(0.0).alias("a"), F.lit(0.0).alias("b")))
        split = materialize(ranges.join(nodes.where("leaves > 1"), "_key").select(
            "_key", first.alias("_first"), widest.alias("_axis"), (F.col("_all") * first / F.col("leaves")).alias("_left"),
            F.lit(leaf * 0.001).alias("_least"), F.lit(leaf * 0.02).alias("_group")), "nodes")
        value = F.element_at(F.array(*[F.col(n) for n in names], F.lit(None).cast("double")), F.col("_axis.i") + 1)
        place = F.floor(4095 * (value - F.col("_axis.a")) / F.nullif(F.col("_axis.b") - F.col("_axis.a"), F.lit(0.0)))
        keyed = materialize(rows.join(split.select("_key", "_axis", "_first"), "_key", "left").withColumn(
            "_h", F.shiftleft(F.coalesce(place, F.lit(0)).cast("long"), 48).bitwiseOR(F.col("_tie"))).drop("_axis"), "keyed")
        limits = cut_at_budget(keyed.where("_first IS NOT NULL"), split.select("_key", "_left", "_least", "_group"))
        over = F.when(F.col("_h") >= F.col("_limit"), F.col("_first")).otherwise(0)
        rows = keyed.join(limits, "_key", "left").withColumn("_key", F.col("_key") + over).drop("_h", "_first", "_limit")
        halves = F.array(F.struct("_key", first.alias("leaves")), F.struct((F.col("_key") + first).alias("_key"), (F.col("leaves") - first).alias("leaves")))
        nodes = nodes.select(F.explode(F.when(F.col("leaves") > 1, halves).otherwise(F.array(F.struct("_key", "leaves")))).alias("n")).select("n.*")
    placed = rows.select("doc_id", F.col("_size").alias("size"), "text_crc32", F.col("_key").alias("shard"))
    return number_within(placed, ["shard"], "slot")


def write_shards(docs: DataFrame, placed: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the documents to one folder for each shard, as told by ``tree_shards`` for the same rows."""
    where = placed.select(F.col("doc_id").alias("_id"), F.col("text_crc32").alias("_crc"), "shard").distinct()
    crc = F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    rows = docs.join(where, F.col(doc_id).eqNullSafe(F.col("_id")) & (crc == F.col("_crc"))).drop("_id", "_crc")
    rows.write.partitionBy("shard").parquet(folder)
