"""Connected components of an undirected graph given as an edge DataFrame.

Min-label propagation with hooking and pointer jumping: every round each edge proposes the smaller of its
two labels to both ends and to both labels, each vertex keeps the smallest proposal, then jumps to its
label's label. Proposals are combined by partial aggregation, so a vertex of huge degree is a few
counters per task. Each round's labels are written once to the shared checkpoint folder, which bounds the
lineage. The final label of a component is its smallest vertex id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupewise.session import discard, materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) for every vertex that appears in an edge; component = smallest vertex id."""
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).filter(F.col("u") != F.col("v"))
    e = materialize(e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct(), "cc-edges")
    labels = materialize(e.select(F.col("u").alias("vertex")).union(e.select(F.col("v").alias("vertex"))).distinct()
                         .withColumn("label", F.col("vertex")), "cc-labels")
    while True:
        lu = labels.select(F.col("vertex").alias("u"), F.col("label").alias("lu"))
        lv = labels.select(F.col("vertex").alias("v"), F.col("label").alias("lv"))
        el = e.join(lu, "u").join(lv, "v").filter(F.col("lu") != F.col("lv"))
        proposals = (el.select(F.explode(F.array("u", "v", "lu", "lv")).alias("t"), F.least("lu", "lv").alias("p"))
                     .groupBy("t").agg(F.min("p").alias("p")))
        hooked = (labels.select("vertex", F.col("label").alias("old")).join(proposals, F.col("vertex") == F.col("t"), "left")
                  .select("vertex", "old", F.least("old", F.coalesce("p", "old")).alias("label")))
        parent = hooked.select(F.col("vertex").alias("label"), F.col("label").alias("grand"))
        jumped = materialize(hooked.join(parent, "label", "left")
                             .select("vertex", "old", F.least("label", F.coalesce("grand", "label")).alias("label")), "cc-labels")
        discard(labels)
        labels = jumped
        if jumped.filter(F.col("label") != F.col("old")).limit(1).count() == 0:
            discard(e)
            return labels.select("vertex", F.col("label").alias("component"))
