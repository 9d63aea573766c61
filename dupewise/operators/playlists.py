"""Playlists checked against the deletion plan.

A playlist names one file on each line. Python only decodes and splits the text, since Spark has no decoder for GBK;
where each line leads is found by joins, so playlists and catalog may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupewise.session import materialize

BOM = b"\xef\xbb\xbf"


def decode(content: bytes) -> tuple[str, str] | None:
    """(text, encoding) of a playlist without its byte-order mark; None when it is neither UTF-8 nor GBK."""
    for encoding in ("utf-8", "gbk"):
        try:
            return (content.removeprefix(BOM) if encoding == "utf-8" else content).decode(encoding), encoding
        except UnicodeDecodeError:
            pass
    return None


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for entry_id, content in zip(pdf["entry_id"], pdf["content"]):
            found = decode(bytes(content))
            if found is None:
                yield pd.DataFrame({"entry_id": [entry_id], "line_no": [0], "line": [None]})
                continue
            lines = [line.removesuffix("\r") for line in found[0].split("\n")]
            named = [(entry_id, i, line) for i, line in enumerate(lines, 1) if line and not line.startswith("#")]
            yield pd.DataFrame(named, columns=["entry_id", "line_no", "line"])


def playlist_lines(playlists: DataFrame) -> DataFrame:
    """``entry_id, line_no, line`` of each line that names a file; a playlist that can't be decoded gives line 0, NULL."""
    return playlists.select("entry_id", "content").mapInPandas(_lines, "entry_id long, line_no int, line string")


def is_playlist(path: str = "full_path"):
    return F.lower(F.col(path)).endswith(".m3u")


def repair_playlists(texts: DataFrame, plan: DataFrame, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(where each line of the playlists leads, playlists that can't be decoded).

    A line is 'moved' when its track is flagged for deletion, with the kept copy as ``new_path``, 'kept' when the catalog
    has the track, else 'missing'. Playlists that are flagged themselves are left out.
    """
    plan = materialize(plan.select("full_path", "hash_value", "is_keep", "delete_flag"), "plan")
    flagged = plan.filter("delete_flag = 1")
    playlists = texts.filter(is_playlist() & F.col("content").isNotNull()).join(flagged.select("full_path"), "full_path", "left_anti")
    lines = materialize(playlist_lines(playlists), "lines")
    folder = F.regexp_replace("full_path", r"(?s)[^/]*\z", "")
    path = F.when(F.startswith("line", F.lit("/")), F.col("line")).otherwise(F.concat(folder, "line"))
    asked = materialize(lines.filter("line_no > 0").join(playlists.select("entry_id", "full_path"), "entry_id")
                        .select("entry_id", "line_no", path.alias("old_path")), "asked")
    paths = asked.select(F.col("old_path").alias("full_path")).distinct()
    keepers = plan.filter("is_keep = 1").select("hash_value", F.col("full_path").alias("_kept"))
    moved = flagged.join(paths, "full_path", "left_semi").join(keepers, "hash_value").select("full_path", "_kept")
    known = entries.filter("is_dir = 0").select("full_path").distinct().join(paths, "full_path", "left_semi").withColumn("_known", F.lit(True))
    # One row per track that some line names, written so that a track on very many lists can be split.
    tracks = materialize(paths.join(moved, "full_path", "left").join(known, "full_path", "left").withColumnRenamed("full_path", "old_path"), "tracks")
    status = F.when(F.col("_kept").isNotNull(), "moved").when(F.col("_known"), "kept").otherwise("missing")
    new = F.coalesce("_kept", F.when(F.col("_known"), F.col("old_path")))
    found = asked.join(tracks, "old_path").select("entry_id", "line_no", "old_path", status.alias("status"), new.alias("new_path"))
    broken = lines.filter("line_no = 0").select("entry_id").join(playlists.select("entry_id", "full_path"), "entry_id")
    return found, broken


def _rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        contents = []
        for content, moves in zip(pdf["content"], pdf["moves"]):
            content = bytes(content)
            text, encoding = decode(content)
            lines = text.split("\n")
            for move in moves:
                i = move["line_no"] - 1
                lines[i] = move["new_path"] + ("\r" if lines[i].endswith("\r") else "")
            text, mark = "\n".join(lines), BOM if encoding == "utf-8" and content.startswith(BOM) else b""
            try:
                contents.append(mark + text.encode(encoding))
            except UnicodeEncodeError:  # the kept copy's name has letters that GBK lacks
                contents.append(BOM + text.encode("utf-8"))
        yield pdf[["entry_id", "full_path"]].assign(content=contents)


def repaired_copies(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``entry_id, full_path, content`` of each playlist with moved lines, these lines now naming the kept copies."""
    moves = (found.filter("status = 'moved'").groupBy("entry_id")
             .agg(F.collect_list(F.struct("line_no", "new_path")).alias("moves")))
    return texts.join(moves, "entry_id").select("entry_id", "full_path", "content", "moves").mapInPandas(
        _rewrite, "entry_id long, full_path string, content binary")
