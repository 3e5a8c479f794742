"""Graph jobs on DataFrames: account rings through shared devices, and page rank.

Both are iterative.  Each iteration is a join plus an aggregation; lineage is
cut with ``checkpoint()`` into the session's checkpoint folder, and the driver
only receives one number per iteration (how many labels changed, or how far
the ranks moved) to decide when to stop.  Iterations run until convergence,
with no cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import checkpoint_root


def account_device_edges(logs: DataFrame) -> DataFrame:
    """Distinct (account, device) pairs from logs where both are present."""
    return logs.where(F.col("uid").isNotNull() & F.col("mid").isNotNull()).select("uid", "mid").distinct()


def connected_accounts(edges: DataFrame) -> DataFrame:
    """Label each account with the smallest account id (text order) of its connected component.

    The graph is bipartite (accounts and devices).  Each round, a device takes
    the smallest label of its accounts and an account the smallest label of its
    devices; then every account also takes its label's label (pointer jumping),
    which shortens long chains so rounds grow with the log of the diameter.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint()
    labels = edges.select("uid").distinct().withColumn("label", F.col("uid")).checkpoint()
    while True:
        device_label = edges.join(labels, "uid").groupBy("mid").agg(F.min("label").alias("label"))
        via_devices = edges.join(device_label, "mid").groupBy("uid").agg(F.min("label").alias("label"))
        jumped = via_devices.alias("a").join(
            via_devices.alias("b"), F.col("a.label") == F.col("b.uid"), "left"
        ).select(F.col("a.uid").alias("uid"), F.least(F.col("a.label"), F.col("b.label")).alias("label"))
        new_labels = jumped.checkpoint()
        changed = new_labels.alias("n").join(labels.alias("o"), "uid").where(F.col("n.label") != F.col("o.label")).count()
        labels = new_labels
        if changed == 0:
            return labels


def account_device_clusters(logs: DataFrame) -> DataFrame:
    """Per account: its cluster id and the numbers of accounts and devices in its cluster."""
    edges = account_device_edges(logs)
    labels = connected_accounts(edges)
    accounts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_accounts"))
    devices = (
        edges.join(labels, "uid").select("mid", "label").distinct()
        .groupBy("label").agg(F.count(F.lit(1)).alias("cluster_devices"))
    )
    return labels.join(accounts, "label").join(devices, "label").select(
        "uid", F.col("label").alias("cluster_id"), "cluster_accounts", "cluster_devices"
    )


def page_rank(transitions: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
              checkpoint_every: int = 10) -> DataFrame:
    """Stationary visit share of every page under page-to-page moves with teleporting.

    ``transitions`` has (pgid, npgid, transitions).  A page passes its rank to
    next pages in proportion to its moves; a page with no moves out spreads its
    rank over all pages.  ``rank(p) = (1 - damping) / P + damping * incoming``,
    and the ranks sum to 1.  Iterates until the largest change is below
    ``tolerance``.

    The part that every page gets alike (teleports, and rank of pages without
    moves out) only scales the result.  It is held at 1 during the steps, which
    then need no total over all pages, and the ranks are scaled once at the end.
    """
    checkpoint_root(transitions.sparkSession)
    moves = transitions.select(F.col("pgid").alias("src"), F.col("npgid").alias("dst"), "transitions")
    out_total = moves.groupBy("src").agg(F.sum("transitions").alias("_out"))
    weights = moves.join(out_total, "src").select(
        "src", "dst", (F.col("transitions") / F.col("_out")).alias("w")
    ).checkpoint()
    pages = moves.select(F.col("src").alias("page")).union(moves.select(F.col("dst").alias("page"))).distinct()
    ranks = pages.select("page", F.lit(1 / (1 - damping)).alias("rank")).checkpoint()
    while True:
        previous = ranks
        for _ in range(checkpoint_every):
            inflow = weights.join(ranks, weights["src"] == ranks["page"]).groupBy("dst").agg(
                F.sum(F.col("rank") * F.col("w")).alias("inflow")
            )
            ranks = ranks.select("page").join(inflow, ranks["page"] == inflow["dst"], "left").select(
                "page", (1 + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank")
            )
        ranks = ranks.checkpoint()
        moved, total = ranks.alias("n").join(previous.alias("o"), "page").agg(
            F.max(F.abs(F.col("n.rank") - F.col("o.rank"))), F.sum("n.rank")
        ).first()
        if moved is None or moved < tolerance * total:
            return ranks.select("page", (F.col("rank") / F.lit(total)).alias("rank"))
