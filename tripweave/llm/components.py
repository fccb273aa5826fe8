"""Connected components of a graph given as pairs of long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node that has an edge.

    ``edges`` has the columns ``u`` and ``v``. In turns, every node hands its larger
    and then its smaller neighbours to the smallest one it knows, until only stars
    are left. That takes a number of turns logarithmic in the number of nodes, each
    with sums and joins on single nodes; no component is ever gathered anywhere.
    """
    larger, smaller = F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    current, known = staged(edges.filter("u <> v").select(larger, smaller).distinct(), "edges"), None
    while True:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Written first, so that the join's sides are plain shuffles: Spark then splits a node with very many neighbours.
        least = staged(both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")), "least")
        handed = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = handed.groupBy("u").agg(F.min("v").alias("m"))
        moved = handed.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = staged(moved.union(least).distinct(), "edges")
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == known or not state[0]:
            break
        known = state
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
