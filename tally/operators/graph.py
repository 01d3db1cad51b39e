"""Connected components of a graph given as edges or as groups of members.

Each group (for example the cast list of one title) links all its members.
Instead of materialising every pair of a group, which grows with the square
of the group size, each member is linked to the group's smallest member: a
star with the same connectivity and one edge per member.

Components are found by contracting the graph round by round:

1. every node with a smaller neighbour hooks onto the smallest such neighbour, and
   the choices are followed to their end, twice as far with each step, so a chain
   of any length is one node after a few steps;
2. edges are rewritten to the labels of their ends, and edges inside one label
   and repeated edges go, so the next round works on a smaller graph;
3. the loop stops when no edge is left.  Labels only decrease, and never below
   the component's smallest node, so it always ends.

Labels only decrease and always name a node of the same component.  The choices
of all rounds are followed once at the end, from the last round to the first.
Edges and choices are written to the shared scratch folder each round, so a lost
executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import stored


def star_edges(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """``(u, v)`` edges linking each member to its group's smallest member."""
    m = memberships.select(F.col(group).alias("g"), F.col(member).alias("u"))
    centers = m.groupBy("g").agg(F.min("u").alias("v"))
    return m.join(centers, "g").where(F.col("u") != F.col("v")).select("u", "v")


def _relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Edges between the labels of their ends, larger label first, without repeats."""
    of_u = labels.select(F.col("node").alias("u"), F.col("label").alias("lu"))
    of_v = labels.select(F.col("node").alias("v"), F.col("label").alias("lv"))
    ends = edges.join(of_u, "u", "left").join(of_v, "v", "left").select(
        F.coalesce("lu", "u").alias("a"), F.coalesce("lv", "v").alias("b"))
    return _ordered(ends, "a", "b")


def _ordered(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (edges.where(F.col(a) != F.col(b))
            .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())


def _followed(hooks: DataFrame) -> DataFrame:
    """``(node, label)``: where each node's choice, that node's own choice and so on end."""
    labels, ahead = hooks.toDF("node", "label"), True
    while ahead:
        onward = labels.select(F.col("node").alias("label"), F.col("label").alias("beyond"))
        steps = stored(labels.join(onward, "label", "left").select(
            "node", F.coalesce("beyond", "label").alias("label"), F.col("beyond").isNotNull().alias("ahead")), "labels")
        labels, ahead = steps.select("node", "label"), not steps.where("ahead").isEmpty()
    return labels


def edge_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with a smaller node in its component.

    Nodes that are missing from the result are the smallest of their component.
    Edges with a null end are ignored.
    """
    edges = stored(_ordered(edges.select(a, b), a, b), "edges")
    rounds = []
    while not edges.isEmpty():
        labels = _followed(edges.groupBy("u").agg(F.min("v")))
        rounds.append(labels)
        edges = stored(_relabel(edges, labels), "edges")
    if not rounds:
        return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    settled = rounds.pop()
    while rounds:
        final = settled.select(F.col("node").alias("label"), F.col("label").alias("last"))
        settled = stored(rounds.pop().join(final, "label", "left")
                         .select("node", F.coalesce("last", "label").alias("label"))
                         .unionByName(settled).distinct(), "labels")
    return settled.select("node", F.col("label").alias("component"))


def connected_components(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """``(node, component)`` for every member; component is the smallest member."""
    found = edge_components(star_edges(memberships, group, member), "u", "v")
    nodes = memberships.select(F.col(member).alias("node")).where(F.col("node").isNotNull()).distinct()
    return nodes.join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def component_sizes(components: DataFrame) -> DataFrame:
    """Adds ``size``: the number of nodes in each node's component.

    Sizes are an aggregate per component joined back, not a window, so one
    very large component is counted by many tasks.
    """
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component")
