"""The twelve statement tables as stored tables, built in full or brought up to date for changed documents only.

Each document is parsed once.  What the tables need of it is stored as text blocks (``document_blocks``), in hash buckets
of the object key, and everything else is read from those blocks, column by column:

* the twelve wide tables, one per frequency and section;
* ``metric_names``: how many documents of a bucket hold each metric, which gives the tables' columns;
* ``loaded_periods``: how many periods each ticker has and its newest one, so that a worklist parses no document;
* ``document_rejects`` and ``bounded_text_violations``: what does not fit, for the data's owners.

An update parses the changed documents and rewrites the buckets they fall into.  All tables switch to the new state
together.  A table whose metric names would collide as columns is left out of the new state, with an error in the report.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodwise.functions.periods import year_month_to_date
from periodwise.operators import documents as docs
from periodwise.sources.buckets import BucketStore, Change

BLOCKS, NAMES, LOADED = "document_blocks", "metric_names", "loaded_periods"
REJECTS, VIOLATIONS = "document_rejects", "bounded_text_violations"


@dataclass
class TableBuild:
    table_name: str
    row_count: int
    metric_columns: int
    error: str | None = None


def _loaded(blocks: DataFrame) -> DataFrame:
    """bucket, ticker, frequency, number of periods and newest period of each document with periods."""
    dates = F.transform("fiscal_year", year_month_to_date)
    with_rows = blocks.where(F.size("fiscal_year") > 0)
    return with_rows.select("bucket", "ticker", "frequency", F.size("fiscal_year").alias("periods"), F.array_max(dates).alias("latest"))


def _write_tables(change: Change, blocks: DataFrame) -> list[TableBuild]:
    """Store the blocks of the touched buckets and derive every table of these buckets from them."""
    change.write(BLOCKS, blocks)
    stored = change.read(BLOCKS).where(F.col("bucket").isin(change.touched))
    keys = ["bucket", "frequency", "section", "metric"]
    change.write(NAMES, docs.block_metrics(stored, "bucket").groupBy(keys).agg(F.count(F.lit(1)).alias("documents")).coalesce(1))
    change.write(LOADED, _loaded(stored))
    rejected = stored.where("reason IS NOT NULL").where(F.col("frequency") == docs.FREQUENCIES[0])
    change.write(REJECTS, rejected.select("bucket", "object_key", "reason"))
    change.write(VIOLATIONS, docs.block_violations(stored, "bucket"))

    # only names and one count for each frequency reach the driver
    names: dict[tuple[str, str], list[str]] = {}
    for row in change.read(NAMES).select("frequency", "section", "metric").distinct().collect():
        names.setdefault((row.frequency, row.section), []).append(row.metric)
    periods = {row.frequency: row.n for row in change.read(LOADED).groupBy("frequency").agg(F.sum("periods").alias("n")).collect()}

    def write_table(table: tuple[str, str]) -> TableBuild:
        name, metrics = docs.table_name(*table), sorted(names.get(table, []))
        clashes = docs.name_collisions(metrics)
        if clashes:
            change.leave_out(name)
            return TableBuild(name, 0, len(metrics), f"column names collide: {clashes[:10]}")
        change.write(name, docs.section_table(stored, *table, metrics, "bucket"))
        return TableBuild(name, periods.get(table[0], 0), len(metrics))

    # the tables do not depend on each other, so a few are written at a time
    with ThreadPoolExecutor(4) as pool:
        return list(pool.map(write_table, [(f, s) for f in docs.FREQUENCIES for s in docs.SECTIONS]))


def build_statements(spark: SparkSession, doc_store: DataFrame, root: str) -> list[TableBuild]:
    """Build all tables from all documents, replacing the previous build below ``root``."""
    store = BucketStore(spark, root)
    change = store.change()
    builds = _write_tables(change, store.in_buckets(docs.document_blocks(doc_store), "object_key"))
    change.commit()
    return builds


def update_statements(spark: SparkSession, changed: DataFrame, root: str) -> list[TableBuild]:
    """Bring the tables up to date with new versions of some documents (object_key, body).

    The result equals a full build over all current documents.  A changed document that gives no rows loses its old ones.
    """
    store = BucketStore(spark, root)
    if store.version() is None:
        return build_statements(spark, changed, root)
    change = store.change(store.touched_by(changed, "object_key"))
    others = store.read(BLOCKS).where(F.col("bucket").isin(change.touched)).drop("bucket")
    kept = others.join(changed.select("object_key"), "object_key", "left_anti")
    builds = _write_tables(change, store.in_buckets(kept.unionByName(docs.document_blocks(changed)), "object_key"))
    change.commit()
    return builds


def build_report(spark: SparkSession, builds: list[TableBuild]) -> DataFrame:
    rows = [(b.table_name, int(b.row_count), int(b.metric_columns)) for b in builds]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, metric_columns int")


def read_statement_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A stored table without its bucket column; None if it was never built."""
    table = BucketStore(spark, root).read(name)
    return table.drop("bucket") if table is not None else None


def read_loaded_quarters(spark: SparkSession, root: str) -> DataFrame:
    """(ticker, latest) from the last build, one row per ticker with quarterly rows; none before the first build."""
    loaded = read_statement_table(spark, root, LOADED)
    if loaded is None:
        return spark.createDataFrame([], T.StructType.fromDDL("ticker string, latest date"))
    return loaded.where("frequency = 'quarterly'").select("ticker", "latest")


def read_cells(spark: SparkSession, root: str, keys: DataFrame | None = None) -> DataFrame:
    """Stored figures in long form, of all documents or of those with the given ``object_key``."""
    blocks = read_statement_table(spark, root, BLOCKS)
    if keys is not None:
        blocks = blocks.join(keys.select("object_key").distinct(), "object_key", "left_semi")
    return docs.block_cells(blocks)
