"""The operators applied to the tables of a folder, with digests of their results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupewise.llm import (best_fit, centroids, chat, mixing, packing, personal_data, quality, sharding, shingle_join, token_files,
                          vector_links, warc, word_runs)
from dupewise.llm.frames import table
from dupewise.session import materialize, ship_package, work_dir


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records and list what the archives hold."""
    ship_package(spark)
    path = work_dir(spark, "warc") + "/archives"
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every piece of every document in a training sequence of 2048 tokens."""
    ship_package(spark)
    pieces = packing.cut_documents(table(spark, folder, "documents"), tokenizer_file())
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checked).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files, then list the documents found in them."""
    ship_package(spark)
    path = work_dir(spark, "tokens") + "/files"
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_file())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the quality rules."""
    ship_package(spark)
    docs = table(spark, folder, "documents", "doc_id", "text")
    model = quality.train(docs, table(spark, folder, "labels"))
    return quality.judge(docs, model).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                             "n_repeat_words", "base_failed", "kept")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List the personal data of every document."""
    ship_package(spark)
    found = table(spark, folder, "documents").select("doc_id", personal_data.spans("text").alias("s"))
    named = lambda *kinds: F.filter("s", lambda x: x["kind"].isin(*kinds))
    joined = lambda a: F.array_join(F.transform(a, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = personal_data.KINDS[:4]
    return found.select("doc_id", *[F.size(named(k)).cast("long").alias(f"n_{k}") for k in base],
                        F.sha2(joined(named(*base)), 256).alias("base_sha256"), joined("s").alias("spans"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources of all documents to their target weights."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def formatted_turns(turns: DataFrame) -> DataFrame:
    """Format conversations, then read turns and loss text back from the output and digest them."""
    ship_package(turns.sparkSession)
    return chat.digest_conversations(chat.format_conversations(turns))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in eight shards of equal bytes, by length and language."""
    dimensions = {"length": F.length("text"), "language": sharding.category("lang")}
    placed = sharding.tree_shards(table(spark, folder, "documents"), dimensions, shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose four-word shingles agree in 85 of 100."""
    ship_package(spark)
    return shingle_join.similar_groups(table(spark, folder, "documents"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link all vectors of equal labels at a cosine of 0.93 and mark the first of each group as kept."""
    ship_package(spark)
    linked = vector_links.link_vectors(table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all vectors of 64 components around 16 centroids in three rounds."""
    ship_package(spark)
    found = centroids.cluster_vectors(table(spark, folder, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def digested_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of repeated words in every text; tell the longest, and digests of all runs and of the collapsed text."""
    ship_package(docs.sparkSession)
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"])))
    found = word_runs.collapse_runs(docs).withColumn("_longest", longest)
    length, period = -F.col("_longest.less"), F.col("_longest.period")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "_longest.start", length.alias("length"), "_longest.period",
                        F.expr("-1000 * _longest.less div _longest.period").alias("exponent_milli"),
                        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def best_fit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents, uncut where possible, into as few sequences of 4096 tokens as possible."""
    ship_package(spark)
    pieces = packing.cut_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 4096)
    checked = pieces.withColumns({"ids_crc32": F.crc32("ids"), "piece": F.expr("int(start div 4096)")}).drop("ids")
    return best_fit.pack_best_fit(checked, 4096).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
