"""Connected components of a graph that is given as pairs of linked nodes.

Every round hooks each node onto its smallest neighbour, follows the hooks to
their roots by doubling, and replaces the nodes of the remaining links by their
roots. A root without smaller neighbours takes at least one other node in, so
rounds grow with the logarithm of the number of nodes, however long a chain of
links is, and the loop ends only when no link between two roots is left. Each
round's tables are checkpointed, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souklake.session import ensure_checkpoint_dir


def _to_roots(hooks: DataFrame) -> DataFrame:
    """``(node, root)`` with each root replaced by its own root until all are final."""
    while True:
        up = hooks.select(F.col("node").alias("root"), F.col("root").alias("_up"))
        jumped = hooks.join(up, "root", "left").select(
            "node", F.coalesce("_up", "root").alias("root"), F.col("_up").isNotNull().alias("_moved")).checkpoint()
        hooks = jumped.drop("_moved")
        if jumped.where("_moved").isEmpty():
            return hooks


def component_labels(links: DataFrame) -> DataFrame:
    """``links`` of two columns -> ``(node, component)``: the smallest node that each
    node reaches. Nodes without a link to another node are not returned."""
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct().checkpoint()
    labels = links.select("node").union(links.select("root")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        roots = _to_roots(links.groupBy("node").agg(F.min("root").alias("root")))
        labels = labels.join(roots.withColumnRenamed("node", "component"), "component", "left").select(
            "node", F.coalesce("root", "component").alias("component")).checkpoint()
        of = [roots.select(F.col("node").alias(end), F.col("root").alias(f"_{end}")) for end in ("node", "root")]
        a, b = F.coalesce("_node", "node"), F.coalesce("_root", "root")
        links = links.join(of[0], "node", "left").join(of[1], "root", "left").where(a != b).select(
            F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct().checkpoint()
    return labels


def connected_components(edges: DataFrame, entity: str = "entity", key: str = "key") -> DataFrame:
    """Components of entities that share keys: ``edges(entity, key)`` -> ``(entity,
    component)``, the component being its smallest entity. Entities without a key are
    not returned. Each key links its entities to the smallest of them, so a key shared
    by very many entities costs one link for each and no pairs among them."""
    edges = edges.select(F.col(entity).alias("_e"), F.col(key).alias("_k")).where("_e is not null and _k is not null").distinct()
    links = edges.join(edges.groupBy("_k").agg(F.min("_e").alias("_first")), "_k").select("_e", "_first")
    labels = component_labels(links)
    return edges.select("_e").distinct().join(labels, F.col("_e") == F.col("node"), "left").select(
        F.col("_e").alias(entity), F.coalesce("component", "_e").alias("component"))
