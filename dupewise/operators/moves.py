"""Recognising moved and renamed files by their contents.

Vanished and new paths with equal contents are matched one to one. A file that kept the end of its path (its name, or its
name and folders) is preferred, so rounds go from long common endings to none. In each round both sides are numbered
within content and ending and joined on the number: a content that stands at very many paths is neither gathered in one
task nor paired with itself.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupewise.operators.ranking import number_rows
from dupewise.session import materialize

CONTENT = ["size_bytes", "hash_value"]


def match_moves(gone: DataFrame, new: DataFrame, sep: str = "/") -> DataFrame:
    """``old_path, new_path, size_bytes, hash_value`` of each match between rows with ``path`` and a content.

    For k from the greatest number of path segments down to 0, unmatched paths with equal contents and the same last k
    segments pair up in byte order until one side runs out. Rows without a size or hash match nothing.
    """
    parts = F.split("path", re.escape(sep))
    ending = lambda k: F.array_join(F.slice(parts, F.greatest(F.size(parts) - k + 1, F.lit(1)), k), sep)
    columns = ["path", *CONTENT]
    rows = gone.select(*columns, F.lit(True).alias("old")).union(new.select(*columns, F.lit(False).alias("old"))).distinct()
    on_both = lambda df, *keys: (df.groupBy(*keys).agg(F.count_if("old").alias("a"), F.count_if(~F.col("old")).alias("b"))
                                 .filter("a > 0 AND b > 0").select(*keys))
    rest = materialize(rows.join(materialize(on_both(rows, *CONTENT), "shared"), CONTENT, "left_semi"), "unmatched")
    endings = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.struct(k.alias("k"), ending(k).alias("e")))
    shared = on_both(rest.select(*CONTENT, "old", F.explode(endings).alias("e")), *CONTENT, "e").select("e.k").distinct()
    found = [rest.sparkSession.createDataFrame([], "old_path string, new_path string, size_bytes long, hash_value string")]
    for k in sorted((r["k"] for r in shared.collect()), reverse=True):  # no more than a path has segments
        able = rest.filter(F.size(parts) >= k).withColumn("_end", ending(F.lit(k)))
        group = [*CONTENT, "_end"]
        numbered = number_rows(able, ["old", *group], ["path"], "_n")
        side = lambda old, name: numbered.filter(F.col("old") == old).select(F.col("path").alias(name), *group, "_n")
        pairs = materialize(side(True, "old_path").join(side(False, "new_path"), [*group, "_n"]).select(found[0].columns), "moves")
        found.append(pairs)
        done = pairs.select(F.col("old_path").alias("path"), F.lit(True).alias("old")).union(pairs.select("new_path", F.lit(False)))
        rest = materialize(rest.join(done, ["path", "old"], "left_anti"), "unmatched")
        if rest.select("old").distinct().count() < 2:
            break
    return reduce(DataFrame.union, found)
