"""Learn which flagged copies reviewers approve and score the flagged copies nobody has reviewed.

Features are columns of the plan and of the file's folder: group size, rank, size, folder depth and
preference, library, extension. Labels are each entry's counting decision (approve 1, reject 0). The model
is Spark ML's logistic regression, trained and applied as distributed jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupewise.operators.approvals import latest_decisions
from dupewise.operators.plan import flagged_ok
from dupewise.operators.duplicates import with_folder_path
from dupewise.operators.ranking import add_rank_columns
from dupewise.sources.tables import Catalog

NUMERIC = ["group_size", "rn", "log_size", "depth", "pref_rank", "path_len"]


def flagged_features(plan: DataFrame, entries: DataFrame, library: DataFrame, rules) -> DataFrame:
    e = with_folder_path(entries.select("id", "library_id", "parent_path", "ext"), library)
    e = add_rank_columns(e, rules).select(F.col("id").alias("entry_id"), "depth", "pref_rank", "path_len",
                                          F.when(F.coalesce(F.lower("ext"), F.lit("")) == "", F.lit("(none)"))
                                          .otherwise(F.lower("ext")).alias("ext_l"))
    p = flagged_ok(plan).join(e, "entry_id")
    return p.withColumns({"log_size": F.log1p(F.coalesce("size_bytes", F.lit(0)).cast("double")),
                          "lib": F.col("library_id").cast("string"),
                          "group_size": F.col("group_size").cast("double"), "rn": F.col("rn").cast("double")})


def model_pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=["lib", "ext_l"], outputCols=["lib_i", "ext_i"], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=["lib_i", "ext_i"], outputCols=["lib_v", "ext_v"], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[*NUMERIC, "lib_v", "ext_v"], outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.5,
                            standardization=True)
    return Pipeline(stages=[idx, enc, vec, lr])


def labelled_and_unreviewed(features: DataFrame, approvals: DataFrame) -> tuple[DataFrame, DataFrame]:
    d = latest_decisions(approvals).filter(F.col("decision").isNotNull()).select("entry_id", "decision")
    labelled = features.join(d, "entry_id").withColumn("label", (F.col("decision") == "approve").cast("double"))
    unreviewed = features.join(d, "entry_id", "left_anti")
    return labelled, unreviewed


def approval_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval probability for each flagged, guarded plan row that has no reviewer decision yet."""
    from dupewise.plans.dedupe import delete_plan

    c = Catalog(spark, data_dir)
    feats = flagged_features(delete_plan(spark, data_dir), c.entries, c.library, c.folder_rules)
    labelled, unreviewed = labelled_and_unreviewed(feats, c.approvals)
    model = model_pipeline().fit(labelled)
    scored = model.transform(unreviewed)
    return scored.select("entry_id", "library_id", "full_path", "group_size", "rn",
                         vector_to_array("probability")[1].alias("approve_score"))
