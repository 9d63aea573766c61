"""Choosing which copies to keep so that whole folders become free.

Folders are gone through from the least to the most preferred. One can go if all its contents also lie in folders that
haven't gone. More preferred folders are still there at that moment, so only the contents count of which it is the most
preferred holder: for each of these some less preferred holder must have stayed. That depends on later folders alone, so
all folders whose later holders are settled are decided at the same time, round by round. A folder with a content of
its own stays at once, and most others settle in the next rounds; only chains of folders that each depend on the next
take longer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupewise.operators.ranking import add_rank_columns, number_rows
from dupewise.operators.trees import current_contents
from dupewise.session import materialize

PAIR = ["size_bytes", "hash_value"]


def free_folders(holds: DataFrame, folders: DataFrame) -> DataFrame:
    """``seq, goes`` of every folder.

    ``holds`` has a row for each folder ``seq`` and content in it; ``folders`` tells whether a folder is ``complete``,
    that is, holds nothing of unknown content. The smallest ``seq`` is the most preferred.
    """
    firsts = materialize(holds.groupBy(*PAIR).agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("n")), "first-holders")
    own = firsts.groupBy(F.col("first").alias("seq")).agg(F.min("n").alias("fewest"))
    known = folders.join(own, "seq", "left").select(
        "seq", F.when(~F.col("complete") | (F.col("fewest") == 1), False).when(F.col("fewest").isNull(), True).alias("goes"))
    known = materialize(known, "folder-states")
    settled, waiting = known.filter("goes IS NOT NULL"), known.filter("goes IS NULL").select(F.col("seq").alias("first"))
    others = holds.join(firsts.filter("n > 1"), PAIR).filter(F.col("seq") != F.col("first"))
    others = materialize(others.join(waiting, "first", "left_semi").select("first", F.xxhash64(*PAIR).alias("content"), "seq"), "holders")
    while others.limit(1).count():
        state = others.join(settled, "seq", "left").groupBy("first", "content").agg(
            F.max((~F.col("goes")).cast("int")).alias("stays"), F.count_if(F.col("goes").isNull()).alias("open"))
        lost = F.coalesce(F.col("stays"), F.lit(0)) == 0
        done = state.groupBy("first").agg(F.max((lost & (F.col("open") == 0)).cast("int")).alias("needed"),
                                          F.max(lost.cast("int")).alias("unsure"))
        done = materialize(done.filter("needed = 1 OR unsure = 0").select(F.col("first").alias("seq"), (F.col("needed") == 0).alias("goes")),
                           "settled")
        settled = materialize(settled.union(done), "folder-states")
        others = materialize(others.join(done.select(F.col("seq").alias("first")), "first", "left_anti"), "holders")
    return settled


def keep_whole_folders(entries: DataFrame, rules: DataFrame, sep: str = "/") -> DataFrame:
    """Every copy of a repeated content with ``is_keep`` and ``whole_folder``, 1 if all files of its folder can go.

    Folders are preferred by the rules, then by depth, length and name. Each content is kept once, in the most preferred
    folder that stays, under the first path there.
    """
    files = current_contents(entries).withColumn("folder", F.coalesce("folder", F.lit("")))
    files = materialize(files.select("full_path", "folder", "file.*"), "files")
    places = files.groupBy("folder").agg((F.count("entry_id") == F.count(F.lit(1))).alias("complete"))
    ranked = add_rank_columns(places.withColumnRenamed("folder", "folder_path"), rules, sep)
    numbered = number_rows(ranked, [], ["pref_rank", "depth", "path_len", "folder_path"], "seq")
    places = materialize(numbered.select(F.col("folder_path").alias("folder"), "seq", "complete"), "folders")
    known = materialize(files.filter("entry_id IS NOT NULL").join(places.select("folder", "seq"), "folder"), "files")
    states = free_folders(known.select("seq", *PAIR).distinct(), places.select("seq", "complete"))
    copies = known.join(states, "seq")
    kept = copies.groupBy(*PAIR).agg(F.min(F.when(~F.col("goes"), F.struct("seq", "full_path"))).alias("kept"), F.count(F.lit(1)).alias("n"))
    return copies.join(materialize(kept.filter("n > 1"), "kept"), PAIR).select(
        "entry_id", "full_path", *PAIR, (F.col("full_path") == F.col("kept.full_path")).cast("int").alias("is_keep"),
        F.col("goes").cast("int").alias("whole_folder"))
