"""Connected components of a link table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``), where
    the component is its smallest node.

    Each round points every node at its smallest neighbour, follows that
    pointer once more, and replaces the ends of the links by what they point
    at.  Links inside one node vanish, so the link table shrinks quickly; the
    pointers of all rounds together lead every node to its component.  A round
    is written below the shared work folder, which cuts the lineage.  Loops
    and repeated links do no harm; no links give an empty table.
    """
    links = checkpointed(_simple(links), "links")
    rounds = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        up = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")) \
            .select("node", F.least("node", "near").alias("to"))
        up = checkpointed(up, "pointers")
        # Every node with a link has a pointer, so these joins lose nothing.
        step = up.select(F.col("node").alias("to"), F.col("to").alias("top"))
        up = checkpointed(up.join(step, "to").select("node", F.col("top").alias("to")), "pointers")
        a, b = (up.select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab")
        links = checkpointed(
            _simple(links.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))),
            "links")
        rounds.append(up)
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[0]
    for up in rounds[1:]:
        further = up.select(F.col("node").alias("to"), F.col("to").alias("top"))
        found = found.join(further, "to", "left").select("node", F.coalesce("top", "to").alias("to"))
    return found.select("node", F.col("to").alias("component"))


def _simple(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
