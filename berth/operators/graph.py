"""Connected components of the browser-account sign-in graph.

Random-priority contraction: every node is ranked by a hash of its id.  In
each round every node of the current graph hooks onto the lowest-ranked of
itself and its neighbours, every edge is replaced by the edge between the
two hooks (self-loops dropped), and every original node's label follows its
hook.  The graph shrinks by a constant factor per round in expectation, so
the number of rounds grows with the logarithm of the graph, even along long
chains where plain label propagation needs one round per hop.  Each round is
a min-aggregation (map-side partial step, so a node linked to very many
others is reduced before the shuffle) and a few joins; the shrinking graph
and the labels are checkpointed to the shared checkpoint folder so lineage
stays short.  A component's label is one of its nodes; callers derive any
other representative (here the smallest uid) with one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.sources.store import ensure_checkpoint_dir


def _rank(node: Column) -> Column:
    return F.struct(F.xxhash64(node).alias("h"), node.alias("id"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of an undirected edge list (src, dst); equal labels = same component.

    Rounds run until no edge is left between different hooks; every round
    strictly lowers the rank of one end of each remaining edge, so this ends.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    graph = both.filter(F.col("src") != F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    graph = graph.distinct().checkpoint()
    labels = graph.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while graph.limit(1).count() > 0:
        best = graph.groupBy("a").agg(F.min(_rank(F.col("b"))).alias("_nb"))
        hook = best.select(
            F.col("a").alias("x"),
            F.when(F.col("_nb") < _rank(F.col("a")), F.col("_nb.id")).otherwise(F.col("a")).alias("to"),
        ).checkpoint()
        labels = (
            labels.join(hook.withColumnRenamed("x", "label"), "label", "left")
            .select("node", F.coalesce(F.col("to"), F.col("label")).alias("label"))
            .checkpoint()
        )
        graph = (
            graph.join(hook.select(F.col("x").alias("a"), F.col("to").alias("a2")), "a")
            .join(hook.select(F.col("x").alias("b"), F.col("to").alias("b2")), "b")
            .select(F.col("a2").alias("a"), F.col("b2").alias("b"))
            .filter(F.col("a") != F.col("b"))
            .distinct()
            .checkpoint()
        )
    return labels


def device_account_clusters(sign_ins: DataFrame) -> DataFrame:
    """Browsers and accounts linked through sign-ins, with each cluster's smallest uid and size."""
    links = sign_ins.filter((F.col("action") == "sign_in") & F.col("uid").isNotNull()).select(
        F.concat(F.lit("c:"), F.col("client_id")).alias("src"), F.concat(F.lit("u:"), F.col("uid")).alias("dst")
    ).distinct()
    comp = connected_components(links)
    members = comp.select(
        F.when(F.col("node").startswith("c:"), "client").otherwise("uid").alias("member_type"),
        F.substring(F.col("node"), 3, 1 << 30).alias("member"),
        "label",
    )
    per = members.groupBy("label").agg(
        F.min(F.when(F.col("member_type") == "uid", F.col("member"))).alias("cluster"), F.count("*").alias("size"))
    return members.join(per, "label").select("member_type", "member", "cluster", "size")
