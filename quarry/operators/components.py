"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import write_and_reload


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Columns node, component (the least node linked to it) for every node of an edge.

    ``edges`` has columns a and b in any order and may repeat. Each round links all of a node's
    larger neighbours, then all of its smaller ones, to the least of them, which halves long
    chains: the number of rounds grows with the logarithm of the longest path. It ends when a
    round changes nothing. Least neighbours are aggregated before they are joined back, so a
    node with very many neighbours needs no task of its own. Rounds are stored in ``folder``,
    which must be new.
    """
    def towards_least(pairs: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        stored = write_and_reload(pairs.where("a > b").distinct(), f"{folder}/{name}")
        state = stored.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return stored, tuple(state)

    links, state = towards_least(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "edges")
    step = 0
    while True:
        step += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger, _ = towards_least(larger, f"larger_{step}")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select("b", "m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links, new_state = towards_least(smaller.unionByName(least.select("a", F.col("m").alias("b"))), f"smaller_{step}")
        if new_state == state:
            break
        state = new_state
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
