"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.tables import discard, merged, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``: BIGINT) can reach.

    Returns ``node`` and ``component``, once per node that has an edge. In
    each step every node that sees a smaller one hangs itself and its larger
    neighbours below the smallest it sees; paths shorten until only stars are
    left, after a number of steps that grows with the logarithm of their
    length. Each step is written to the shared folder and deleted after the
    next; ``edges`` is read more than once, so it should be stored as well.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before, rows, last = None, edges.count(), None
    while True:
        # Every node tells its larger neighbours about the smallest node it sees, itself included ...
        edges = merged(edges, rows)
        both = merged(edges.union(edges.select("b", "a")), rows)
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("other"))
        linked = merged(larger.join(lowest, "a").select(F.col("other").alias("a"), F.col("low").alias("b")), rows)
        linked = merged(linked.distinct(), rows)
        # ... and ties those it has heard of to the smallest of them.
        lowest = linked.groupBy("a").agg(F.min("b").alias("low"))
        tied = linked.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(merged(merged(tied.union(lowest), rows).distinct(), rows), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        discard(last)
        if state == before:
            ends = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            components = stored(merged(edges.toDF("node", "component").union(ends), rows), "components")
            discard(edges)
            return components
        before, rows, last = state, state[0], edges
