"""Connected components of links between rows, found by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked id: (id, component), the smallest id it reaches.

    Takes links (a, b).  In each round every node moves to the neighbour that
    a fresh random order puts first, and links are drawn between what is left;
    about half of the nodes go, so the rounds grow with the logarithm of the
    largest component.  Each round is checkpointed in the shared folder, so a
    lost executor costs no more than that round.
    """
    shared_dir(links.sparkSession)
    edges = links.where("a != b").select("a", "b").checkpoint()
    places = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("at", F.col("id"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        own = F.struct(F.xxhash64("a", F.lit(turn)).alias("rank"), F.col("a").alias("node"))
        other = F.struct(F.xxhash64("b", F.lit(turn)).alias("rank"), F.col("b").alias("node"))
        moves = (both.groupBy("a").agg(F.min(other).alias("first"))
                 .select("a", F.least("first", own)["node"].alias("to")).checkpoint())
        places = (places.join(moves, places["at"] == moves["a"], "left")
                  .select("id", F.coalesce("to", "at").alias("at"))).checkpoint()
        edges = (edges.join(moves, "a").select(F.col("to").alias("a"), "b")
                 .join(moves.select(F.col("a").alias("b"), F.col("to").alias("c")), "b")
                 .where("a != c").select(F.least("a", "c").alias("a"), F.greatest("a", "c").alias("b"))
                 .distinct().checkpoint())
    smallest = places.groupBy("at").agg(F.min("id").alias("component"))
    return places.join(smallest, "at").select("id", "component")
