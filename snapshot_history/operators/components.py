"""Connected components of entities linked by edges or by shared tokens.

Edges are rewritten in rounds until every component is a star around its least
member. A round first links each node's larger neighbours to the least node of
its neighbourhood, then does the same for its smaller neighbours. Distances
shrink by a constant factor per round, so a chain of n nodes settles in about
log(n) rounds, and there is no limit on the number of rounds.

A neighbourhood is only ever reduced to its minimum, by an aggregation with
map-side partial sums; it is never gathered, and no pairs within it are formed.
Each round is checkpointed to the shared checkpoint folder, which cuts the
growing lineage and lets a lost executor recompute only one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_history.sources import io


def _towards_least(edges: DataFrame) -> DataFrame:
    """Replace each edge (node, neighbour) by one from the neighbour to the node's least neighbour or itself."""
    least = edges.groupBy("node").agg(F.min("neighbour").alias("least"))
    return edges.join(least.withColumn("least", F.least("node", "least")), "node")


def component_labels(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, label) for every node of an edge that is not itself the least of its component.

    ``label`` is the component's least node. A node absent from the result
    belongs to its own label. Edges with a null end and loops are ignored.
    """
    io.checkpoint_root(edges.sparkSession)
    links = (
        edges.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("neighbour"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        both = links.union(links.select("neighbour", "node"))
        larger = (
            _towards_least(both)
            .where(F.col("neighbour") > F.col("node"))
            .select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
            .distinct()
        )
        smaller = _towards_least(larger)
        links = (
            smaller.select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
            .union(smaller.select("node", F.col("least").alias("neighbour")))
            .where(F.col("node") != F.col("neighbour"))
            .distinct()
            .checkpoint()
        )
        state = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "neighbour").cast("decimal(38,0)"))
        ).first()
        if state == seen:
            return links.select("node", F.col("neighbour").alias("label"))
        seen = state


def connected_components(links: DataFrame, entity: str, token: str) -> DataFrame:
    """(``entity``, ``group_key``, ``group_size``) for every entity in ``links``.

    ``links`` holds (entity, token) pairs; an entity with no token should be
    given a token of its own so that it forms a group of one. Each entity is
    linked to the least entity of each of its tokens, so a token shared by very
    many entities gives one edge per entity.
    """
    io.checkpoint_root(links.sparkSession)
    pairs = links.select(F.col(entity).alias("e"), F.col(token).alias("t")).distinct().checkpoint()
    least = pairs.groupBy("t").agg(F.min("e").alias("least"))
    labels = component_labels(pairs.join(least, "t"), "e", "least")
    groups = (
        pairs.select("e")
        .distinct()
        .join(labels.withColumnRenamed("node", "e"), "e", "left")
        .select("e", F.coalesce("label", "e").alias("label"))
    )
    sizes = groups.groupBy("label").agg(F.count(F.lit(1)).cast(T.LongType()).alias("group_size"))
    return groups.join(sizes, "label").select(
        F.col("e").alias(entity), F.col("label").alias("group_key"), "group_size"
    )
