"""Connected components, and joins in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodwise.session import work_dir


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, how: str = "left", pieces: int = 16) -> DataFrame:
    """Join many rows to a table with one row per key when one key may hold a large share of the rows.

    Rows of a key are dealt over ``pieces`` partitions by a hash of the whole row, and the small side is
    repeated for each piece.  Null keys match each other.
    """
    left = rows.withColumn("_piece", F.pmod(F.xxhash64(*rows.columns), F.lit(pieces)).cast("int"))
    right = per_key.withColumnRenamed(key, "_key").withColumn("_of", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))))
    on = left[key].eqNullSafe(right["_key"]) & (left["_piece"] == right["_of"])
    return left.join(right, on, how).drop("_piece", "_of", "_key")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared work folder and read it back, so that a lost executor never repeats it."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _edges(pairs: DataFrame) -> DataFrame:
    """Distinct edges (u, v) with u < v, from columns a and b."""
    return pairs.where("a != b").select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    near = _both_ways(edges)
    smallest = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _edges(join_per_key(near.where("v > u"), smallest, "u", "inner").selectExpr("v AS a", "m AS b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest neighbour."""
    smaller = edges.selectExpr("v AS u", "u AS v")
    smallest = smaller.groupBy("u").agg(F.min("v").alias("m"))
    spokes = join_per_key(smaller, smallest, "u", "inner").selectExpr("v AS a", "m AS b")
    return _edges(spokes.unionByName(smallest.selectExpr("u AS a", "m AS b")))


def component_roots(pairs: DataFrame) -> DataFrame:
    """(node, component) for every node of ``pairs`` (a, b) but the smallest of its component, which names it.

    Large-star and small-star alternate (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014)
    until the edges stay the same; their number of rounds is logarithmic in the size of a component.
    """
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    current = stored(_edges(pairs), "components")
    before, now = None, current.select(state.alias("s")).first()
    while now != before:
        current = stored(_small_star(_large_star(current)), "components")
        before, now = now, current.select(state.alias("s")).first()
    return current.select(F.col("v").alias("node"), F.col("u").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every distinct ``node``; the component is named by its smallest node."""
    roots = component_roots(edges)
    named = nodes.select("node").distinct().join(roots, "node", "left")
    return named.select("node", F.coalesce("component", "node").alias("component"))
