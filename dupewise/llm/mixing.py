"""Mixing sources to target weights by hash thresholds, without sorting.

A source that is to give more than it holds is taken whole and then once more in part. Which part is decided by
a hash of each document: those under the source's threshold are taken. The threshold comes from a histogram of
sizes over source and hash bucket; only the bucket in which the budget runs out is split into finer buckets, again
and again, until one document is left in it. Every run picks the same documents, and a larger budget keeps all
that a smaller one took.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dupewise.llm.frames import WORD, cut_at_budget
from dupewise.session import materialize


def word_count(text: str) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weighted_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of one row per source (``_key``, ``source``, ``source_size``).

    Sources get the weights in turn, in code point order with null last. They share ``share`` of all sizes by
    weight; a target stops at ``most`` times the source's size, and what it leaves goes to the others.
    """
    turn = Window.orderBy(F.col("source").isNull(), "source")
    given = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                         (F.pmod(F.row_number().over(turn) - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = (sizes.withColumn("_w", given).withColumn("_cap", F.lit(float(most)) * F.col("source_size"))
            .withColumn("_level", F.col("_cap") / F.col("_w")))
    every = Window.partitionBy()
    filled = Window.orderBy("_level", "_key").rowsBetween(Window.unboundedPreceding, 0)
    # A source stops at its cap if the budget still suffices once all sources have risen to its level.
    rows = (rows.withColumn("_all", F.lit(float(share)) * F.sum("source_size").over(every))
            .withColumn("_need", F.sum("_cap").over(filled)
                        + F.col("_level") * (F.sum("_w").over(every) - F.sum("_w").over(filled)))
            .withColumn("_full", F.col("_need") <= F.col("_all")))
    left = F.col("_all") - F.sum(F.when(F.col("_full"), F.col("_cap")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_w"))).over(every)
    target = F.when(F.col("_full"), F.col("_cap")).otherwise(F.least("_cap", left * F.col("_w") / F.nullif(open_weight, F.lit(0.0))))
    return rows.select("_key", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 17, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                carry: bool = False) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies``.

    With ``carry``, ``document`` holds all columns of the row, so nobody has to find it again by its id.

    Sizes are words. The words taken of a source differ from its target by at most half of one document. A null
    source is a source of its own; null and empty texts have size 0. Rows equal in id and text are taken
    together or not at all.
    """
    key = F.when(F.col(source).isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), source))
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 4)
    sized = [F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), key.alias("_key"),
             word_count(text).alias("_size"), hashed.alias("_h")]
    rows = materialize(docs.select(*sized), "sized")
    sources = rows.groupBy("_key", "source").agg(F.sum("_size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    goals = materialize(weighted_targets(sources, weights, share, most).withColumn("_whole", whole), "targets")
    rest = goals.select("_key", (F.col("target") - F.col("_whole") * F.col("source_size")).alias("_left"),
                        F.lit(0.0).alias("_least"), F.lit(0.0).alias("_group"))
    # Written, its small size is known, and the documents stay where they are in the join.
    limits = materialize(goals.join(cut_at_budget(rows, rest), "_key"), "limits")
    if carry:
        # Copies depend on a row's own values and its source's limit alone, so no text is written for this.
        rows = docs.select(*sized, F.struct("*").alias("document"))
    return rows.drop("source").join(limits, "_key").select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target",
        (F.col("_whole") + F.when(F.col("_h") < F.col("_limit"), 1).otherwise(0)).cast("int").alias("copies"),
        *(["document"] if carry else []))
