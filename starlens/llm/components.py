"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours to its smallest one,
    then every node links its smaller neighbours to the smallest. Long chains halve each time, and no
    step holds a node's neighbours in memory. Null nodes are ignored.
    """
    edges = stored(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "components")
    before = None
    while True:
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").selectExpr("b AS a", "m AS b")
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a")
        edges = stored(
            smaller.where("b <> m")
            .selectExpr("b AS a", "m AS b")
            .unionByName(smallest.selectExpr("a", "m AS b"))
            .distinct(),
            "components",
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if now == before:
            break
        before = now
    roots = edges.selectExpr("b AS node", "b AS component").distinct()
    return edges.selectExpr("a AS node", "b AS component").unionByName(roots)
