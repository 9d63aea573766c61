"""Scanner CSV rows (all fields text) to typed catalog rows, and scans compared with the catalog.

Validation and typing are column expressions; a row is usable when its number fields are blank or
integers and its time is blank or ``yyyy-MM-ddTHH:mm:ss``. One bad row rejects its whole file on import,
so a partly broken scan never becomes a partial library.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dupewise.functions.paths import name_ext, split_relative, strip_trailing_sep
from dupewise.functions.values import blank_to_null, int_text_ok, iso_seconds_to_epoch, iso_text_ok, parse_int
from dupewise.operators.ranking import number_rows

NUMBER_FIELDS = ["is_dir", "is_archive", "size_bytes"]
TYPED_COLUMNS = ["csv_file", "root_path", "full_path", "parent_path", "name", "ext", "is_dir", "is_archive",
                 "size_bytes", "mtime", "hash_algo", "hash_value"]


def _number_ok(field: str, prefix: str = "") -> Column:
    """Blank or a whole number that fits the field; flags are ints."""
    ok = int_text_ok(F.col(prefix + field))
    if field == "size_bytes":
        return ok
    return ok & F.coalesce(parse_int(prefix + field).between(-(1 << 31), (1 << 31) - 1), F.lit(True))


def row_ok(prefix: str = "") -> Column:
    """The row's number fields and time are blank or well formed."""
    ok = iso_text_ok(F.col(prefix + "mtime_iso"))
    for f in NUMBER_FIELDS:
        ok = ok & _number_ok(f, prefix)
    return ok


def first_bad_field() -> Column:
    """Name of the first malformed field of a row, in column order; NULL for a good row."""
    expr = None
    for f in NUMBER_FIELDS:
        cond = ~_number_ok(f)
        expr = F.when(cond, F.lit(f)) if expr is None else expr.when(cond, F.lit(f))
    return expr.when(~iso_text_ok(F.col("mtime_iso")), F.lit("mtime_iso"))


def typed_rows(rows: DataFrame) -> DataFrame:
    """Type well-formed scan rows: blank text to NULL, blank flags to 0, time to UTC epoch seconds."""
    return rows.select(
        "csv_file", "root_path", "full_path", "parent_path", "name",
        blank_to_null(F.col("ext")).alias("ext"),
        parse_int("is_dir", 0, "int").alias("is_dir"),
        parse_int("is_archive", 0, "int").alias("is_archive"),
        parse_int("size_bytes").alias("size_bytes"),
        iso_seconds_to_epoch("mtime_iso").alias("mtime"),
        blank_to_null(F.col("hash_algo")).alias("hash_algo"),
        blank_to_null(F.col("hash_value")).alias("hash_value"))


def split_scan_rows(scan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed good rows, quarantined raw rows with a reason)."""
    flagged = scan.withColumn("_bad", first_bad_field())
    good = typed_rows(flagged.filter(F.col("_bad").isNull()))
    bad = flagged.filter(F.col("_bad").isNotNull()).withColumn("reason", F.concat(F.lit("bad "), F.col("_bad"))) \
        .drop("_bad")
    return good, bad


def scan_summary(scan: DataFrame) -> DataFrame:
    """Per scan file: loose files, archives, unusable rows and bytes of usable rows."""
    ok = row_ok()
    arch = parse_int("is_archive", 0, "int")
    size = F.coalesce(parse_int("size_bytes"), F.lit(0))
    return scan.groupBy("csv_file").agg(
        F.count_if(ok & (arch == 0)).alias("n_files"),
        F.count_if(ok & (arch == 1)).alias("n_archives"),
        F.count_if(~ok).alias("n_errors"),
        F.coalesce(F.sum(F.when(ok, size)), F.lit(0)).cast("bigint").alias("n_bytes"))


def path_parts(scan: DataFrame, sep: str = "/") -> DataFrame:
    """Parent folder (relative to the root), name and extension of each scanned path under its root."""
    parent, name = split_relative("full_path", "root_path", sep)
    out = scan.select("csv_file", "full_path", parent.alias("parent_path"), name.alias("name"))
    return out.filter(F.col("name").isNotNull()).withColumn("ext", name_ext("name"))


def rejected_files(scan: DataFrame) -> DataFrame:
    """Scan files holding at least one malformed row, with the first bad field seen in the file."""
    bad = scan.withColumn("_bad", first_bad_field()).filter(F.col("_bad").isNotNull())
    order = F.when(F.col("_bad") == "is_dir", 1).when(F.col("_bad") == "is_archive", 2) \
        .when(F.col("_bad") == "size_bytes", 3).otherwise(4)
    return bad.groupBy("csv_file").agg(F.min(F.struct(order.alias("o"), F.col("_bad").alias("field"))).alias("m")) \
        .select("csv_file", F.col("m.field").alias("first_bad_field"))


def max_id(table: DataFrame, id_col: str = "id") -> int:
    """The greatest id of a table (0 when empty): one aggregated value."""
    value = table.agg(F.max(id_col)).collect()[0][0]
    return int(value) if value is not None else 0


def folder_name(csv_file: Column) -> Column:
    """Name of the folder holding a scan file: 'scans/cleaned/scan-000.csv' gives 'cleaned'."""
    parent = F.regexp_extract(csv_file, r"^(.*)/[^/]*$", 1)
    return F.when(parent == "", F.lit("")).otherwise(F.substring_index(parent, "/", -1))


def plan_scan_import(scan: DataFrame, library: DataFrame, clock: str,
                     last_id: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed rows of accepted files with their new library id, new library rows, rejected files).

    Accepted files, in byte order of ``csv_file``, take ids after the greatest existing library id. The
    file list is one row per scan file, so numbering it is cheap.
    """
    rejected = rejected_files(scan)
    files = scan.groupBy("csv_file").agg(F.min("root_path").alias("root_path"))
    accepted = files.join(rejected, "csv_file", "left_anti")
    base = max(max_id(library), last_id)
    # One row per scan file: a plain window over the file list is enough.
    numbered = accepted.withColumn("_k", F.row_number().over(Window.orderBy("csv_file")))
    ids = numbered.select("csv_file", "root_path", (F.lit(base) + F.col("_k")).cast("bigint").alias("library_id"))
    new_libs = ids.select(F.col("library_id").alias("id"), folder_name(F.col("csv_file")).alias("name"),
                          "root_path", F.lit(None).cast("string").alias("note"),
                          F.lit(clock).alias("created_at"))
    rows = typed_rows(scan.join(accepted.select("csv_file"), "csv_file", "left_semi"))
    rows = rows.join(ids.select("csv_file", "library_id"), "csv_file")
    return rows, new_libs, rejected


def with_new_ids(rows: DataFrame, existing_ids: DataFrame, order_cols: list[str], id_col: str = "id",
                 last_id: int = 0) -> DataFrame:
    """Give rows new unique ids after ``last_id`` and the greatest existing id, contiguous, without a single-task sort."""
    base = max(max_id(existing_ids, id_col), last_id)
    numbered = number_rows(rows, [], order_cols, out_col="_k")
    return numbered.withColumn(id_col, (F.lit(base) + F.col("_k")).cast("bigint")).drop("_k")


def scanned_rows(scan: DataFrame, library: DataFrame, sep: str = "/") -> DataFrame:
    """Usable, typed scan rows attached to every library whose root (no trailing separator) is their root."""
    good = typed_rows(scan.filter(row_ok()))
    roots = library.select(F.col("id").alias("library_id"), strip_trailing_sep("root_path", sep).alias("_root"))
    return good.join(roots, good["root_path"] == roots["_root"]).drop("_root")


def latest_scan_per_path(scan_rows: DataFrame) -> DataFrame:
    """Per (library, path) the scan row with the greatest mtime, then size, then hash."""
    best = F.max(F.struct("mtime", "size_bytes", "hash_value")).alias("b")
    return scan_rows.groupBy("library_id", "full_path").agg(best).select(
        "library_id", "full_path", F.col("b.mtime").alias("mtime"), F.col("b.size_bytes").alias("size_bytes"),
        F.col("b.hash_value").alias("hash_value"))


def catalog_side(entries: DataFrame, libraries: DataFrame) -> DataFrame:
    """Files of the given libraries, one per (library, path): the greatest id."""
    f = entries.filter(F.col("is_dir") == 0).join(libraries, "library_id", "left_semi")
    best = F.max(F.struct("id", "size_bytes", "mtime", "hash_value")).alias("b")
    return f.groupBy("library_id", "full_path").agg(best).select(
        "library_id", "full_path", F.col("b.id").alias("id"), F.col("b.size_bytes").alias("size_bytes"),
        F.col("b.mtime").alias("mtime"), F.col("b.hash_value").alias("hash_value"))


def merge_scan(entries: DataFrame, library: DataFrame, scan: DataFrame) -> DataFrame:
    """Per scanned library and scanned path: 'kept', 'updated' or 'inserted', with the scan's values."""
    s = latest_scan_per_path(scanned_rows(scan, library))
    libs = s.select("library_id").distinct()
    c = catalog_side(entries, libs).select("library_id", "full_path", F.col("id").alias("entry_id"),
                                           F.col("size_bytes").alias("c_size"), F.col("mtime").alias("c_mtime"),
                                           F.col("hash_value").alias("c_hash"))
    j = s.join(c, ["library_id", "full_path"], "left")
    same = (F.col("size_bytes").eqNullSafe(F.col("c_size")) & F.col("hash_value").eqNullSafe(F.col("c_hash"))
            & F.floor("c_mtime").cast("double").eqNullSafe(F.col("mtime")))
    origin = F.when(F.col("entry_id").isNull(), "inserted").when(same, "kept").otherwise("updated")
    return j.select("library_id", "full_path", origin.alias("origin"), "size_bytes", "mtime", "hash_value",
                    "entry_id")


def incremental_index(entries: DataFrame, library: DataFrame, scan: DataFrame) -> DataFrame:
    """Label each file of the rescanned libraries new, changed, unchanged or removed."""
    s = latest_scan_per_path(scanned_rows(scan, library))
    libs = s.select("library_id").distinct()
    c = catalog_side(entries, libs).select("library_id", "full_path", F.col("size_bytes").alias("c_size"),
                                           F.col("mtime").alias("c_mtime"), F.col("hash_value").alias("c_hash"),
                                           F.lit(True).alias("_in_catalog"))
    s = s.withColumn("_in_scan", F.lit(True))
    j = s.join(c, ["library_id", "full_path"], "full_outer")
    unchanged = (F.col("size_bytes") == F.col("c_size")) & (F.floor("c_mtime").cast("double") == F.col("mtime"))
    status = (F.when(F.col("_in_catalog").isNull(), "new").when(F.col("_in_scan").isNull(), "removed")
              .when(F.coalesce(unchanged, F.lit(False)), "unchanged").otherwise("changed"))
    j = j.withColumn("status", status)
    hash_value = (F.when(F.col("status") == "unchanged", F.col("c_hash"))
                  .when(F.col("status").isin("new", "changed"), F.col("hash_value")))
    return j.select("library_id", "full_path", "status", hash_value.alias("hash_value"),
                    F.col("status").isin("new", "changed").alias("needs_hash"))


def plan_drift(plan: DataFrame, entries: DataFrame, library: DataFrame, scan: DataFrame) -> DataFrame:
    """Flagged plan rows checked against a later scan before anything is deleted.

    status is 'not rescanned' when the row's library has no scan rows, 'missing' when the scan of its
    library lacks the path, 'unchanged' when the scan has the same size, the same whole-second mtime
    (NULL equals NULL) and either no hash or the same hash, else 'changed'.
    """
    s = latest_scan_per_path(scanned_rows(scan, library)).select(
        "library_id", "full_path", F.col("mtime").alias("scan_mtime"), F.col("size_bytes").alias("scan_size_bytes"),
        F.col("hash_value").alias("scan_hash_value"), F.lit(True).alias("_seen"))
    libs = s.select("library_id").distinct().withColumn("_scanned", F.lit(True))
    flagged = plan.filter(F.col("delete_flag") == 1).select("entry_id", "library_id", "full_path", "size_bytes",
                                                             "hash_value")
    mtimes = entries.select(F.col("id").alias("entry_id"), F.col("mtime").alias("_mtime"))
    j = flagged.join(mtimes, "entry_id", "left").join(libs, "library_id", "left") \
        .join(s, ["library_id", "full_path"], "left")
    same = ((F.col("scan_size_bytes") == F.col("size_bytes"))
            & F.floor("_mtime").cast("double").eqNullSafe(F.col("scan_mtime"))
            & (F.col("scan_hash_value").isNull() | (F.col("scan_hash_value") == F.col("hash_value"))))
    status = (F.when(F.col("_scanned").isNull(), "not rescanned").when(F.col("_seen").isNull(), "missing")
              .when(F.coalesce(same, F.lit(False)), "unchanged").otherwise("changed"))
    return j.select("entry_id", "library_id", "full_path", status.alias("status"), "scan_size_bytes",
                    "scan_hash_value")

