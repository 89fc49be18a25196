"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakless.llm.common import join_by_frequency, stored


def _with_smallest_neighbour(pairs: DataFrame, name: str) -> DataFrame:
    """``pairs`` plus ``m``, the smallest of ``u`` and its neighbours ``v``.

    The links of a node that has very many of them stay where they are; its ``m`` is sent to them.
    """
    least = pairs.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("copies")).select("u", F.least("u", "m").alias("m"), "copies")
    return join_by_frequency(pairs, stored(least, name), ["u"]).select("u", "v", "m")


def connected_components(links: DataFrame) -> DataFrame:
    """``(u, root)`` for every linked node but the roots, from links ``(u, v)`` of 64-bit nodes.

    ``root`` is the smallest node of the component. Rounds alternate two steps: link larger
    neighbours to the smallest one, then smaller ones. No task gathers the links of a node with
    very many, and links shrink to one star for each component.
    Links of a node to itself are ignored; without links the result is empty.
    """
    found = stored(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        state = found.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if state == before or not state["n"]:
            return found.select("u", F.col("v").alias("root"))
        before = state
        both = found.union(found.select("v", "u"))
        large = _with_smallest_neighbour(both, "least").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _with_smallest_neighbour(stored(large, "links"), "least")
        found = stored(small.select("u", F.col("m").alias("v")).union(small.where("v <> m").select("v", "m")).distinct(), "links")
