"""Grouping ticker spellings that denote one listing.

Nodes are trimmed ticker spellings seen anywhere (universe list, availability,
fetch log, stored documents).  Two kinds of edges join them:

* spellings equal after upper-casing -- each is linked to the smallest member
  of its case group (a star, never all pairs);
* a stored document's ticker and the ``company.symbol`` inside its valid body.

Groups are the connected components of these edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodwise.operators.graphs import connected_components


def ticker_alias_groups(nodes: DataFrame, symbol_edges: DataFrame) -> DataFrame:
    """One row per node: ticker, group_id (smallest member), group_size.

    ``nodes`` has ``ticker`` (trimmed, non-empty, distinct or not);
    ``symbol_edges`` has ``ticker`` and ``symbol`` pairs from stored documents.
    """
    n = nodes.select(F.col("ticker").alias("node")).distinct()
    groups = n.withColumn("upper", F.upper("node"))
    case_min = groups.groupBy("upper").agg(F.min("node").alias("root"))
    case_edges = groups.join(case_min, "upper").select(F.col("node").alias("a"), F.col("root").alias("b"))
    sym = (
        symbol_edges.select(F.col("ticker").alias("a"), F.col("symbol").alias("b"))
        .join(n.withColumnRenamed("node", "a"), "a", "left_semi")
        .join(n.withColumnRenamed("node", "b"), "b", "left_semi")
    )
    comp = connected_components(n, case_edges.unionByName(sym))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("ticker"), F.col("component").alias("group_id"), "group_size"
    )
