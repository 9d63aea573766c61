"""Edge cases of the plan guard, detection, prefix matching and path metrics."""

from __future__ import annotations

from catalog_builder import entry, write_catalog
from dupewise.functions.paths import folder_path, starts_with_ascii_ci
from dupewise.operators import plan as plan_ops
from dupewise.operators.ranking import number_rows, path_metrics, with_folder_priority
from dupewise.plans import dedupe
from pyspark.sql import functions as F

RANKED = "entry_id bigint, library_id bigint, full_path string, size_bytes bigint, hash_value string, rn int"


def test_group_without_keeper_flags_nothing(spark):
    ranked = spark.createDataFrame([(1, 1, "/a", 5, "h", 2), (2, 1, "/b", 5, "h", 3)], RANKED)
    rows = plan_ops.build_delete_plan(ranked, "t").collect()
    assert {r["safety_status"] for r in rows} == {"ERROR_NO_KEEP"}
    assert sum(r["delete_flag"] for r in rows) == 0 and sum(r["bytes_to_free"] for r in rows) == 0


def test_group_with_two_keepers_flags_nothing(spark):
    ranked = spark.createDataFrame([(1, 1, "/a", 5, "h", 1), (2, 1, "/b", 5, "h", 1), (3, 1, "/c", 5, "h", 2)],
                                   RANKED)
    rows = plan_ops.build_delete_plan(ranked, "t").collect()
    assert {r["safety_status"] for r in rows} == {"ERROR_MULTI_KEEP"}
    assert sum(r["is_keep"] for r in rows) == 2 and sum(r["delete_flag"] for r in rows) == 0


def test_null_sizes_and_split_sizes(spark, tmp_path):
    rows = [entry(1, 1, ".", "a", None, "h"), entry(2, 1, "x", "a", None, "h"),
            entry(3, 1, ".", "b", 1, "g"), entry(4, 1, "x", "b", 1, "g"),
            entry(5, 1, "y", "b", 2, "g"), entry(6, 1, "z", "b", 2, "g")]
    folder = write_catalog(spark, str(tmp_path / "cat"), rows)
    plan = dedupe.delete_plan(spark, folder).collect()
    assert sorted(r["entry_id"] for r in plan) == [3, 4, 5, 6]
    assert sum(r["is_keep"] for r in plan) == 1 and {r["group_size"] for r in plan} == {4}


def test_prefix_is_literal_and_ascii_folded(spark):
    df = spark.createDataFrame([("/aXb/c",), ("/A_B/c",), ("/a_b/c",), ("/ÄB/c",)], "p string")
    got = [r[0] for r in df.select(starts_with_ascii_ci("p", "/a_b/")).collect()]
    assert got == [False, True, True, False]


def test_length_counts_characters(spark):
    df = spark.createDataFrame([("/m/ab",), ("/m/音",)], "folder_path string")
    depth, length = path_metrics("folder_path")
    got = df.select(depth, length).collect()
    assert [tuple(r) for r in got] == [(2, 5), (2, 4)]


def test_folder_path_keeps_nulls_and_trims_separator(spark):
    df = spark.createDataFrame([("/r/", "."), ("/r", "a/b"), (None, "a"), ("/r", None)], "root string, parent string")
    got = [r[0] for r in df.select(folder_path("root", "parent")).collect()]
    assert got == ["/r", "/r/a/b", None, None]


def test_rule_exact_folder_differs_from_prefix(spark):
    rules = spark.createDataFrame([(1, "/x/one", "/x/one/sub/"), (2, None, "/X/")],
                                  "rule_rank int, exact_folder string, under_prefix string")
    df = spark.createDataFrame([("/x/one",), ("/x/one/sub/a",), ("/x/one/other",), ("/y",)], "f string")
    got = [r[0] for r in with_folder_priority(df, rules, "f").orderBy("f").select("pref_rank").collect()]
    assert got == [1, 2, 1, 99]


def test_any_number_of_rules(spark):
    rules = spark.range(12_000).selectExpr("cast(id + 1 as int) rule_rank", "concat('/r/', id) exact_folder",
                                           "concat('/R/', id, '/') under_prefix")
    df = spark.createDataFrame([("/r/11999",), ("/r/7/a/b",), (None,)], "f string")
    got = {r["f"]: r["pref_rank"] for r in with_folder_priority(df, rules, "f").collect()}
    assert got == {"/r/11999": 12_000, "/r/7/a/b": 8, None: 99}


def test_numbering_matches_window_with_a_hot_group(spark):
    # One group holds most rows, so it must span several range partitions.
    rows = [(0 if i % 10 else i, i, f"p{i % 7}") for i in range(4000)]
    df = spark.createDataFrame(rows, "g long, id long, name string")
    got = number_rows(df, ["g"], ["name", "id"], num_partitions=16)
    from pyspark.sql import Window
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("name", "id")).cast("int"))
    assert sorted(map(tuple, got.select("g", "id", "rn").collect())) == \
        sorted(map(tuple, want.select("g", "id", "rn").collect()))


def test_backslash_separator_keeps_rows(spark):
    from dupewise.operators.duplicates import with_folder_path
    lib = spark.createDataFrame([(1, "D:\\AA"), (2, "E:\\")], "id bigint, root_path string")
    e = spark.createDataFrame([(1, 1, "x\\y"), (2, 2, "."), (3, 2, "z")], "id bigint, library_id bigint, parent_path string")
    got = {r["id"]: r["folder_path"] for r in with_folder_path(e, lib, "\\").collect()}
    assert got == {1: "D:\\AA\\x\\y", 2: "E:", 3: "E:\\z"}
    depth, _ = path_metrics(F.lit("D:\\AA\\x"), "\\")
    assert spark.range(1).select(depth).collect()[0][0] == 2


def test_compound_archive_names_are_opt_in(spark):
    from dupewise.operators.reports import classify_archives
    from dupewise.sources.tables import ddl
    rows = [(1, 1, "/r/a.tar.gz", ".", "a.tar.gz", "gz", 0, 0, 1, 1.0, None, None, None),
            (2, 1, "/r/b.ZIP", ".", "b.ZIP", "zip", 0, 1, 1, 1.0, None, None, None)]
    e = spark.createDataFrame(rows, ddl("entries"))
    plain = {r["id"]: r["is_archive_by_ext"] for r in classify_archives(e).collect()}
    compound = {r["id"]: r["is_archive_by_ext"] for r in classify_archives(e, compound_exts=True).collect()}
    assert plain == {1: 0, 2: 1} and compound == {1: 1, 2: 1}
