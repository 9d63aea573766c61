"""The approval predictor, checked on held-out reviewed rows."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from conftest import data_root
from dupewise.plans import dedupe
from dupewise.plans.predictor import flagged_features, labelled_and_unreviewed, model_pipeline
from dupewise.sources.tables import Catalog


def _log_loss(pairs):
    eps = 1e-9
    return -sum(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps)) for y, p in pairs) / len(pairs)


def test_held_out_log_loss_not_worse_than_base_rate(spark):
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, "sf0.01")
    c = Catalog(spark, path)
    feats = flagged_features(dedupe.delete_plan(spark, path), c.entries, c.library, c.folder_rules)
    labelled, unreviewed = labelled_and_unreviewed(feats, c.approvals)
    train, test = labelled.randomSplit([0.7, 0.3], seed=7)
    model = model_pipeline().fit(train)
    scored = model.transform(test).select("label", vector_to_array("probability")[1].alias("p")).collect()
    base = train.agg(F.avg("label")).collect()[0][0]
    model_loss = _log_loss([(r["label"], r["p"]) for r in scored])
    base_loss = _log_loss([(r["label"], base) for r in scored])
    assert model_loss <= base_loss + 0.05
    assert unreviewed.join(labelled.select("entry_id"), "entry_id").count() == 0
