"""Connected components of large graphs as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolscope.session import TableSpool


def connected_components(edges: DataFrame, spool: TableSpool) -> DataFrame:
    """The least node of each node's component, as ``node, root``, from edges ``a, b``.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    the least node it knows, then itself and its smaller neighbours.  Both keep the
    number of edges from growing, and the number of rounds is logarithmic.  Least nodes
    come from an aggregate that combines before the shuffle, so a node with very many
    neighbours is not one task.  Nodes that are a root, or on no edge, are not returned.
    """

    def tidy(df: DataFrame) -> DataFrame:
        return df.where("node <> root").distinct()

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()

    links = spool.save(tidy(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))), "links")
    before = state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min(F.least("node", "root")).alias("least"))
        large = tidy(both.where("root > node").join(least, "node").select(F.col("root").alias("node"),
                                                                           F.col("least").alias("root")))
        large = spool.save(large, "large")
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = spool.save(tidy(small.unionByName(least.select("node", F.col("least").alias("root")))), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links
