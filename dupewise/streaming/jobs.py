"""Structured Streaming jobs over catalog rows, approvals and deletion outcomes.

Every job reads a Parquet folder (or file) as a stream and keeps its progress in a checkpoint folder, so
a stop and restart resumes where it left off. Two sink styles are used:

* appends (typed scan rows, quarantined rows, late decisions) go to Spark's Parquet file sink, whose
  commit log makes each micro-batch visible exactly once;
* running results (totals, latest decision) are streaming aggregations in update mode; each micro-batch appends its
  updated rows, tagged with the batch id, to an upsert log. The current value of a key is its row from the greatest
  batch id, and a batch replayed after a crash writes the same rows again, which changes nothing;
* outcomes and first copies are upserted into keyed tables, whose small changes are merged into a new version from time
  to time.

The ``(spark, data_dir)`` functions run a job to completion over a table (``availableNow``) in a fresh
folder under the shared checkpoint root and return the resulting table. The ``start_*`` functions start
the same queries as long-running services over a folder that new files keep arriving in; readers call
``current_values`` (or ``new_duplicates_so_far``) on the output folder at any time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dupewise.operators import scans as sc
from dupewise.operators.approvals import VALID_DECISIONS, normalized_decision
from dupewise.operators.candidates import has_hash
from dupewise.operators.outcomes import audit_columns
from dupewise.plans.dedupe import _PLAN, _with, delete_plan
from dupewise.plans.upserts import KeyedTable
from dupewise.plans.versions import file_system, latest_version, write_version
from dupewise.session import materialize, work_dir
from dupewise.sources.tables import ddl

LATE_AFTER_HOURS = 24


def read_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """A Parquet folder as a stream."""
    reader = spark.readStream.schema(ddl(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def _table_stream(spark: SparkSession, data_dir: str, table: str, source: str | None,
                  max_files: int | None = None) -> DataFrame:
    if source:
        return read_stream(spark, source, table, max_files)
    # As a pattern, the path may name one file as well as a folder of part files.
    return read_stream(spark, f"{data_dir.rstrip('/')}/{table}.parque[t]", table, max_files)


def _finish(queries) -> None:
    for q in queries:
        q.awaitTermination()


def _upsert_log(log_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(log_dir)
    return write


def current_values(spark: SparkSession, log_dir: str, keys: list[str]) -> DataFrame:
    """The newest row of each key in an upsert log."""
    log = spark.read.parquet(log_dir)
    values = [c for c in log.columns if c not in keys and c != "_batch"]
    best = F.max(F.struct("_batch", *values)).alias("_v")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _start(df: DataFrame, checkpoint: str, sink, mode: str = "update", available_now: bool = True,
           file_path: str | None = None):
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    if file_path is not None:
        return w.format("parquet").option("path", file_path).start()
    return w.foreachBatch(sink).start()


# ---- restartable scan import -----------------------------------------------------------------------------

def scan_import_streams(scan: DataFrame, out_dir: str, available_now: bool = True):
    """Start the two appends of a restartable scan import: typed good rows and quarantined raw rows."""
    flagged = scan.withColumn("_bad", sc.first_bad_field())
    good = sc.typed_rows(flagged.filter(F.col("_bad").isNull())).select(*sc.TYPED_COLUMNS)
    bad = (flagged.filter(F.col("_bad").isNotNull())
           .withColumn("reason", F.concat(F.lit("bad "), F.col("_bad"))).drop("_bad"))
    q1 = _start(good, f"{out_dir}/_checkpoints/good", None, "append", available_now, f"{out_dir}/catalog_rows")
    q2 = _start(bad, f"{out_dir}/_checkpoints/quarantine", None, "append", available_now, f"{out_dir}/quarantine")
    return q1, q2


def start_scan_import(spark: SparkSession, source: str, out_dir: str, available_now: bool = False):
    """Start a restartable scan import over a folder of scan-row Parquet files; returns the queries."""
    return scan_import_streams(read_stream(spark, source, "scan_csv"), out_dir, available_now)


def restartable_scan_import(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            source: str | None = None) -> DataFrame:
    """Typed scan rows after the stream has consumed the whole table."""
    out = out_dir or work_dir(spark, "scan-import")
    _finish(scan_import_streams(_table_stream(spark, data_dir, "scan_csv", source), out))
    return spark.read.parquet(f"{out}/catalog_rows")


# ---- running totals per library -------------------------------------------------------------------------

def library_totals(entries: DataFrame) -> DataFrame:
    files = F.col("is_dir") == 0
    return entries.groupBy("library_id").agg(
        F.count_if(files).alias("n_files"), F.count_if(F.col("is_dir") == 1).alias("n_dirs"),
        F.coalesce(F.sum(F.when(files, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("total_bytes"))


def stream_library_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Running file counts and bytes per library, kept in a streaming aggregation."""
    out = out_dir or work_dir(spark, "library-totals")
    _finish(library_totals_streams(_table_stream(spark, data_dir, "entries", source, max_files), out))
    return current_values(spark, f"{out}/log", ["library_id"])


def library_totals_streams(entries: DataFrame, out_dir: str, available_now: bool = True):
    return [_start(library_totals(entries), f"{out_dir}/_checkpoint", _upsert_log(f"{out_dir}/log"),
                   available_now=available_now)]


def start_library_totals(spark: SparkSession, source: str, out_dir: str, available_now: bool = False):
    """Start running per-library totals over a folder of entries files; read them with ``current_values``."""
    return library_totals_streams(read_stream(spark, source, "entries"), out_dir, available_now)


# ---- latest reviewer decision ---------------------------------------------------------------------------

def latest_decision_agg(approvals: DataFrame) -> DataFrame:
    a = approvals.withColumn("decision", normalized_decision()).filter(F.col("decision").isin(VALID_DECISIONS))
    best = F.max(F.struct("decided_at", "received_at", "approval_id", "decision", "reviewer")).alias("d")
    return a.groupBy("entry_id").agg(best).select(
        "entry_id", F.col("d.decision").alias("decision"), F.col("d.reviewer").alias("reviewer"),
        F.col("d.decided_at").alias("decided_at"))


def late_decisions(approvals: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Decisions received more than ``hours`` after they were made (they still count)."""
    return approvals.filter(F.col("received_at") > F.col("decided_at") + F.expr(f"INTERVAL {hours} HOURS"))


def stream_latest_approvals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Each file's current decision; late rows are also reported in a side output."""
    out = out_dir or work_dir(spark, "latest-approvals")
    _finish(approval_streams(_table_stream(spark, data_dir, "approvals", source, max_files), out))
    return current_values(spark, f"{out}/log", ["entry_id"])


def approval_streams(approvals: DataFrame, out_dir: str, available_now: bool = True):
    q1 = _start(latest_decision_agg(approvals), f"{out_dir}/_checkpoint", _upsert_log(f"{out_dir}/log"),
                available_now=available_now)
    q2 = _start(late_decisions(approvals), f"{out_dir}/_checkpoint_late", None, "append", available_now,
                f"{out_dir}/late")
    return [q1, q2]


def start_latest_approvals(spark: SparkSession, source: str, out_dir: str, available_now: bool = False):
    """Start keeping each file's current decision (and the late side output) over a folder of decisions."""
    return approval_streams(read_stream(spark, source, "approvals"), out_dir, available_now)


# ---- outcomes applied to the plan -----------------------------------------------------------------------

OUTCOME_ORDER = ["attempted_at", "reported_at", "last_status", "outcome_error"]


def plan_table(spark: SparkSession, plan_dir: str) -> KeyedTable:
    """The versions of a plan with the outcomes that were reported since the last one."""
    return KeyedTable(spark, plan_dir, ["entry_id"], OUTCOME_ORDER)


def write_plan(plan: DataFrame, plan_dir: str) -> str:
    """Write a plan as a version that takes outcomes."""
    types = {"attempted_at": "timestamp", "reported_at": "timestamp", "last_status": "string", "outcome_error": "string"}
    return write_version(plan.withColumns({c: F.lit(None).cast(t) for c, t in types.items()}), plan_dir)


def outcome_streams(outcomes: DataFrame, plan_dir: str, out_dir: str, available_now: bool = True, most_files: int = 200):
    """Upsert outcomes into the newest plan version; after ``most_files`` small files they go into a new version.

    Each batch holds an entry's latest attempt only, and readers take the latest of all batches. So late, repeated and
    replayed reports change nothing.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("entry_id").agg(F.max(F.struct(
            "attempted_at", "reported_at", F.col("status").alias("last_status"), F.col("error_msg").alias("outcome_error"))).alias("o"))
        latest = latest.select("entry_id", "o.*")
        table = plan_table(batch.sparkSession, plan_dir)
        table.upsert(latest.join(audit_columns(latest).drop("last_status"), "entry_id"))
        table.compact(most_files, add_new=False)

    return [_start(outcomes, f"{out_dir}/_checkpoint", upsert, "append", available_now)]


def start_outcomes(spark: SparkSession, source: str, plan_dir: str, out_dir: str, available_now: bool = False):
    """Keep a written plan up to date with a folder of outcomes; read it with ``plan_table(...).read(add_new=False)``."""
    return outcome_streams(read_stream(spark, source, "outcomes"), plan_dir, out_dir, available_now)


def stream_outcomes_to_plan(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            source: str | None = None, max_files: int | None = None, most_files: int = 200) -> DataFrame:
    """The plan's audit columns after all outcomes were upserted into its current version.

    The plan is built when ``out_dir`` holds none yet.
    """
    out = out_dir or work_dir(spark, "outcomes-to-plan")
    plan_dir = f"{out}/delete_plan"
    if not latest_version(spark, plan_dir):
        write_plan(delete_plan(spark, data_dir), plan_dir)
    _finish(outcome_streams(_table_stream(spark, data_dir, "outcomes", source, max_files), plan_dir, out, most_files=most_files))
    return plan_table(spark, plan_dir).read(add_new=False).select("entry_id", "last_status", "deleted_at", "error_msg")


# ---- new duplicates -------------------------------------------------------------------------------------

CONTENT = ["size_bytes", "hash_value"]


def duplicate_rows(entries: DataFrame) -> DataFrame:
    return (entries.filter((F.col("is_dir") == 0) & has_hash() & F.col("size_bytes").isNotNull())
            .select("id", "full_path", *CONTENT))


def first_copies(rows: DataFrame) -> DataFrame:
    """Per content the smallest id with its path (``m1``), and the smallest id at any other path (``m2``)."""
    m1 = rows.groupBy(*CONTENT).agg(F.min(F.struct("id", "full_path")).alias("m1"))
    other = rows.join(materialize(m1, "firsts"), CONTENT).filter(F.col("full_path") != F.col("m1.full_path"))
    return materialize(m1.join(other.groupBy(*CONTENT).agg(F.min("id").alias("m2")), CONTENT, "left"), "firsts")


def _first_elsewhere() -> Column:
    return F.when(F.col("full_path") != F.col("m1.full_path"), F.col("m1.id")).otherwise(F.col("m2"))


def known_copies(spark: SparkSession, out_dir: str) -> KeyedTable:
    """What later files are compared with: for each content its first copies, and files that had no earlier copy yet."""
    return KeyedTable(spark, f"{out_dir}/known", CONTENT, ["batch"])


def new_duplicate_streams(entries: DataFrame, out_dir: str, available_now: bool = True, most_files: int = 200):
    """Write an alert for each duplicate in the batch that shows it: usually its own, else that of an older copy.

    Per content only a few rows are remembered: its first copies at two paths, and imports of the first path that no
    other copy precedes. A batch that is replayed after a stop finds its alerts written and leaves them alone.
    """
    def alert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = materialize(duplicate_rows(batch).withColumn("alerted", F.lit(False)), "arrivals")
        table = known_copies(spark, out_dir)
        known = table.read()
        if known is not None:
            held = known.join(materialize(rows.select(*CONTENT).distinct(), "contents"), CONTENT, "left_semi")
            rows = materialize(rows.unionByName(held.select(*CONTENT, F.explode("files").alias("f")).select("f.*", *CONTENT)), "arrivals")
        judged = rows.join(first_copies(rows), CONTENT).withColumn("first_id", _first_elsewhere())
        late = F.coalesce(F.col("first_id") < F.col("id"), F.lit(False))
        target = f"{out_dir}/alerts/batch={batch_id}"
        fs, done = file_system(spark, f"{target}/_SUCCESS")
        if not fs.exists(done):
            judged.filter(late & ~F.col("alerted")).select("id", "full_path", *CONTENT, "first_id").write.mode("append").parquet(target)
        kept = judged.filter(~late | (F.col("id") == F.col("m2"))).withColumn("alerted", late)
        table.upsert(kept.groupBy(*CONTENT).agg(F.collect_set(F.struct("id", "full_path", "alerted")).alias("files"))
                     .withColumn("batch", F.lit(batch_id).cast("long")))
        table.compact(most_files)

    return [_start(entries, f"{out_dir}/_checkpoint", alert, "append", available_now)]


def start_new_duplicates(spark: SparkSession, source: str, out_dir: str, available_now: bool = False):
    """Start alerting on duplicates in a folder of entries files; alerts appear below ``alerts`` batch by batch."""
    return new_duplicate_streams(read_stream(spark, source, "entries"), out_dir, available_now)


def new_duplicates_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts, each with the first copy as known by now: an alert may have come before a still older copy."""
    alerts = spark.read.schema("id long, full_path string, size_bytes long, hash_value string, batch long").parquet(f"{out_dir}/alerts")
    files = known_copies(spark, out_dir).read().select(*CONTENT, F.explode("files").alias("f")).select("f.id", "f.full_path", *CONTENT)
    return (alerts.dropDuplicates(["id"]).join(first_copies(files), CONTENT)
            .select("id", "full_path", *CONTENT, _first_elsewhere().alias("first_id")))


def stream_new_duplicates(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          source: str | None = None, max_files: int | None = None, most_files: int = 200) -> DataFrame:
    """Files whose content was already catalogued at another path, over everything streamed so far."""
    out = out_dir or work_dir(spark, "new-duplicates")
    _finish(new_duplicate_streams(_table_stream(spark, data_dir, "entries", source, max_files), out, most_files=most_files))
    return new_duplicates_so_far(spark, out)


# ---- reference SQL (the end state over the whole table) -------------------------------------------------

STREAM_LIBRARY_TOTALS_SQL = """
SELECT library_id, count(*) FILTER (WHERE is_dir = 0) AS n_files, count(*) FILTER (WHERE is_dir = 1) AS n_dirs,
       CAST(COALESCE(sum(size_bytes) FILTER (WHERE is_dir = 0), 0) AS BIGINT) AS total_bytes
FROM entries GROUP BY library_id
"""

STREAM_LATEST_APPROVALS_SQL = """
SELECT entry_id, d AS decision, reviewer, decided_at FROM (
  SELECT *, lower(trim(decision)) AS d,
         row_number() OVER (PARTITION BY entry_id ORDER BY decided_at DESC, received_at DESC, approval_id DESC) AS k
  FROM approvals WHERE lower(trim(decision)) IN ('approve', 'reject')) WHERE k = 1
"""

STREAM_OUTCOMES_TO_PLAN_SQL = _with(_PLAN) + """,
latest AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT entry_id, status, attempted_at, error_msg,
           row_number() OVER (PARTITION BY entry_id ORDER BY attempted_at DESC, reported_at DESC, status DESC) AS k
    FROM outcomes) WHERE k = 1
)
SELECT p.entry_id, l.status AS last_status,
       CASE WHEN l.status = 'deleted' THEN strftime(l.attempted_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') END
         AS deleted_at,
       CASE WHEN l.status = 'failed' THEN l.error_msg WHEN l.status IN ('missing', 'skipped') THEN l.status END
         AS error_msg
FROM plan p LEFT JOIN latest l ON l.entry_id = p.entry_id
"""

STREAM_NEW_DUPLICATES_SQL = """
WITH r AS (SELECT id, full_path, size_bytes, hash_value FROM entries
           WHERE is_dir = 0 AND hash_value IS NOT NULL AND hash_value <> '' AND size_bytes IS NOT NULL),
f AS (
  SELECT r.id, r.full_path, r.size_bytes, r.hash_value,
         (SELECT min(o.id) FROM r o WHERE o.size_bytes = r.size_bytes AND o.hash_value = r.hash_value
            AND o.full_path <> r.full_path) AS first_id
  FROM r
)
SELECT * FROM f WHERE first_id < id
"""
