"""Connected components of an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tambon.session import materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """`id` and `label`, the smallest id of its component, of every vertex of an
    undirected edge list.

    Every round each vertex joins the first of its neighbours and itself, in an
    order drawn anew. Edges then link what the vertices joined, and those inside
    one vertex go. So the graph shrinks by a share each round, also along a
    chain, and all rounds together move little more than the first. Each round
    is written to the checkpoint folder, which keeps the plan short and survives
    a lost executor.
    """
    one_way = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).filter("u is not null and v is not null")
    left = materialize(one_way.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct(), "edges")
    rounds: list[DataFrame] = []
    while not rounds or not left.isEmpty():
        def drawn(vertex: str) -> Column:
            return F.struct(F.xxhash64(vertex, F.lit(len(rounds))), F.col(vertex).alias("to"))

        near = left.select("u", drawn("v").alias("near")).union(left.select("v", drawn("u")))
        joined = near.groupBy("u").agg(F.min("near").alias("near")).select(F.col("u").alias("id"), F.least(drawn("u"), "near")["to"].alias("to"))
        joined = materialize(joined, "joined")
        ends = left.join(joined.toDF("u", "a"), "u").join(joined.toDF("v", "b"), "v").filter("a != b")
        left = materialize(ends.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct(), "edges")
        rounds.append(joined)
    roots = rounds.pop()
    while rounds:
        roots = rounds.pop().join(roots.toDF("to", "root"), "to", "left").select("id", F.coalesce("root", "to").alias("to"))
    roots = materialize(roots, "roots")
    smallest = roots.groupBy("to").agg(F.min("id").alias("label"))
    return materialize(roots.join(smallest, "to").select("id", "label"), "labels")
