"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.work import WorkTables


def connected_components(edges: DataFrame, work: WorkTables) -> DataFrame:
    """Gives every id that an edge names the smallest id it is connected with.

    ``edges`` has the columns a and b.  Each round gives ids a random order,
    moves every id to the first of its neighbours (or itself) and keeps the
    edges between different places; the graph shrinks by a constant factor a
    round, whatever its shape.  In the first round ids with many edges come
    first, so that stars, the usual shape of groups of copies, vanish at once.  All steps are aggregations and equi-joins, so
    no component is ever held by one task.  Edges from an id to itself and
    repeated edges are harmless; edges with a null are ignored; no edges give
    no rows.

    Returns id and component.
    """
    left = work.keep(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                     .distinct())
    moves = []
    while not left.isEmpty():
        order = len(moves)
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c, last: F.struct(last.alias("last"), F.xxhash64(F.lit(order), c).alias("rank"), c.alias("to"))
        if order == 0:
            few = -F.count("*")
            both = both.join(both.groupBy(F.col("a").alias("b")).agg(few.alias("few")), "b")
        else:
            few, both = F.first(F.lit(0)).cast("long"), both.withColumn("few", F.lit(0).cast("long"))
        best = both.groupBy("a").agg(F.min(rank(F.col("b"), F.col("few"))).alias("best"), few.alias("few"))
        move = work.keep(best.select("a", F.least("best", rank(F.col("a"), F.col("few")))["to"].alias("to")))
        ends = left.join(move, "a").select(F.col("to").alias("left"), F.col("b").alias("a"))
        after = work.keep(ends.join(move, "a").select(F.least("left", "to").alias("a"), F.greatest("left", "to").alias("b"))
                          .where("a != b").distinct())
        work.drop(left)
        left = after
        moves.append(move)
    if not moves:
        return left.select(F.col("a").alias("id"), F.col("b").alias("component"))
    places = moves[0].select(F.col("a").alias("id"), F.col("to").alias("place"))
    for move in moves[1:]:
        places = (places.join(move.withColumnRenamed("a", "place"), "place", "left")
                  .select("id", F.coalesce("to", "place").alias("place")))
    places = work.keep(places)
    smallest = places.groupBy("place").agg(F.min("id").alias("component"))
    found = work.keep(places.join(smallest, "place").select("id", "component"))
    work.drop(left, places, *moves)
    return found
