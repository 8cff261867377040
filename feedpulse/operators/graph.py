"""Graph algorithms as iterated DataFrame joins and aggregations.

Edges are hash-partitioned by source once and checkpointed, so each iteration
shuffles only the per-node contributions (partially aggregated by target), not
the edge list. Joins with a row for each node are shuffled: broadcasts of every iteration
would add up in the driver. Each iteration's rank table (one row per node) is checkpointed
into the session's checkpoint folder, which cuts the lineage: a lost executor
recomputes at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 200,
    partitions: int | None = None,
) -> DataFrame:
    """PageRank of a weighted directed graph given as ``src, dst, weight``.

    Nodes are all endpoints. A node without out-edges spreads its rank evenly
    over all nodes. Ranks are positive and sum to 1. Iterates until the L1
    change is below ``tol``, and fails after ``max_iter`` rounds; returns ``node, rank``.
    """
    spark = edges.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    agg = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out_w = agg.groupBy("src").agg(F.sum("w").alias("_W"))
    links = (
        agg.join(out_w.hint("merge"), "src")
        .select("src", "dst", (F.col("w") / F.col("_W")).alias("share"))
        .repartition(parts, "src")
        .checkpoint()
    )
    nodes = (
        links.select(F.col("src").alias("node"))
        .union(links.select(F.col("dst").alias("node")))
        .distinct()
        .repartition(parts, "node")
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    has_out = links.select(F.col("src").alias("node")).distinct().withColumn("_out", F.lit(True))
    nodes = nodes.join(has_out.hint("merge"), "node", "left").select(
        "node", F.coalesce("_out", F.lit(False)).alias("_out")
    ).repartition(parts, "node").checkpoint()

    ranks = nodes.select("node", "_out", F.lit(1.0 / n).alias("rank"))
    dangling = ranks.where(~F.col("_out")).agg(F.sum("rank")).collect()[0][0] or 0.0
    for _ in range(max_iter):
        contrib = (
            links.join(ranks.select(F.col("node").alias("src"), "rank").hint("merge"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("share")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = (
            ranks.select("node", "_out", F.col("rank").alias("_old"))
            .join(contrib.withColumnRenamed("dst", "node").hint("merge"), "node", "left")
            .select(
                "node",
                "_out",
                "_old",
                (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"),
            )
            .checkpoint()
        )
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(~F.col("_out"), F.col("rank"))), F.lit(0.0)),
        ).collect()[0]
        ranks = new.select("node", "_out", "rank")
        if delta < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {delta} after {max_iter} rounds")


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as ``src, dst``.

    Each round points every node's larger neighbours, then its smaller ones, at the
    smallest node it knows; paths shrink by a constant factor, so a chain of n nodes takes
    about log n rounds. Runs until nothing changes. Returns ``node, label`` for all
    endpoints, with the smallest node of the component as label. Loops and null ends are
    allowed; null ends are left out.
    """
    edges = edges.where("src IS NOT NULL AND dst IS NOT NULL")
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct().checkpoint()
    links = edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    ).distinct()
    before = None
    while True:
        links = _to_smallest(links, larger=True)
        links = _to_smallest(links, larger=False).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    labels = links.select(F.col("high").alias("node"), F.col("low").alias("label"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest of them and itself."""
    pairs = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if larger:
        pairs = pairs.union(links.select("low", "high"))
    smallest = pairs.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    found = pairs.join(smallest, "node")
    if larger:
        found = found.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        found = found.select(F.col("other").alias("high"), F.col("least").alias("low")).union(
            smallest.select("node", "least")
        )
    return found.where("high <> low").distinct()


def min_label_components(memberships: DataFrame) -> DataFrame:
    """Connected components of a bipartite ``item, group`` membership graph.

    Each item is linked with the smallest item of its groups, never with every other, so a
    large group costs one row for each member. Returns ``item, label`` with the smallest
    item of each component as label.
    """
    members = memberships.select("item", "group").distinct()
    smallest = members.groupBy("group").agg(F.min("item").alias("first"))
    edges = members.join(smallest, "group").select(F.col("item").alias("src"), F.col("first").alias("dst"))
    return connected_components(edges).select(F.col("node").alias("item"), "label")
