"""Scanner-layout CSV files: write with header and byte-order mark, read back as text.

Windows paths are full of characters that Spark's CSV defaults damage, so the options are explicit: the
doubled-quote escape, no white-space trimming, empty text for NULL, CRLF line ends, and multi-line reads.
The byte-order mark is written by prefixing the first header name with U+FEFF; readers accept files with or
without it.

``write_csv`` adds a version folder under its target: a set of ordered part files, each with its header.
``write_csv_file`` puts one file in the place of an earlier export. Sorting before the write
range-partitions the rows, so part files follow the requested order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupewise.plans.versions import file_system, new_version_path

BOM = "﻿"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

# Scanner CSV layouts, in column order.
ENTRIES_CSV_COLUMNS = ["root_path", "full_path", "parent_path", "name", "ext", "is_dir", "is_archive", "size_bytes",
                       "mtime_iso", "hash_algo", "hash_value"]
MEMBERS_CSV_COLUMNS = ["root_path", "archive_full_path", "member_path", "member_size", "member_mtime", "hash_algo",
                       "hash_value"]
FLAT_CSV_COLUMNS = ["archive_path", "archive_ext", "archive_size_bytes", "archive_mtime_iso", "archive_hash",
                    "entry_path_in_archive", "entry_ext", "entry_size_bytes", "is_dir", "is_encrypted", "method"]


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text; numbers in plain decimal (no exponent for doubles)."""
    out = []
    for field in df.schema.fields:
        typ = field.dataType.simpleString()
        c = F.col(field.name)
        if typ == "double" or typ == "float":
            text = F.when(c == F.floor(c), F.floor(c).cast("decimal(38,0)").cast("string")) \
                .otherwise(F.regexp_replace(c.cast("decimal(38,17)").cast("string"), r"0+$", ""))
            out.append(text.alias(field.name))
        else:
            out.append(c.cast("string").alias(field.name))
    return df.select(out)


def write_csv(df: DataFrame, target_dir: str, bom: bool = True, label: str | None = None) -> str:
    """Write ``df`` as CSV into a new version folder under ``target_dir``; return that folder."""
    return _write_parts(df, new_version_path(target_dir, label), bom)


def _write_parts(df: DataFrame, path: str, bom: bool = True, header: bool = True) -> str:
    text = as_text(df)
    if bom and header:
        first = text.columns[0]
        text = text.withColumnRenamed(first, BOM + first)
    writer = text.write.mode("errorifexists")
    for key, value in WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.option("header", header).csv(path)
    return path


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as text columns bound by header name; a leading byte-order mark is dropped.

    Many tasks share a file unless a quoted value in it holds a line break; only then must one task read it whole.
    """
    reader = spark.read
    for key, value in READ_OPTIONS.items():
        reader = reader.option(key, value)
    line = F.col("value")
    broken = (F.length(F.regexp_replace(line, '[^"]', "")) % 2 == 1) | line.rlike(r"^[\x00-\x20]+$")
    reader = reader.option("multiLine", bool(spark.read.text(path).where(broken).head(1)))
    df = reader.csv(path)
    renamed = [F.col(f"`{c}`").alias(c.lstrip(BOM)) for c in df.columns]
    return df.select(renamed)


def write_csv_file(df: DataFrame, target: str) -> str:
    """Write ``df`` as one CSV file named ``target``; an earlier file there is kept beside it under a dated name.

    Rows are sorted, formatted and written by many tasks, each its part in the order of ``df``. Then the parts' bytes
    are joined behind the header line. The file appears under its name only when it is complete.
    """
    spark = df.sparkSession
    stamp = new_version_path("").split("=")[1]
    fs, final = file_system(spark, target)
    folder = _write_parts(df, f"{target}.new-{stamp}", header=False)
    _, parts = file_system(spark, folder)
    names = sorted(s.getPath().getName() for s in fs.listStatus(parts) if s.getPath().getName().startswith("part-"))
    joined = file_system(spark, f"{folder}/joined")[1]
    out = fs.create(joined)
    try:
        out.write(bytearray((BOM + ",".join(df.columns) + WRITE_OPTIONS["lineSep"]).encode()))
        for name in names:
            part = fs.open(file_system(spark, f"{folder}/{name}")[1])
            try:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(part, out, 1 << 20, False)
            finally:
                part.close()
    finally:
        out.close()
    if fs.exists(final):
        fs.rename(final, file_system(spark, f"{target}.until-{stamp}")[1])
    fs.rename(joined, final)
    fs.delete(parts, True)
    return target
