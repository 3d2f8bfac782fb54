"""Readers for the staging tables.

Every reader takes the folder that holds the tables and returns a lazy
DataFrame; column pruning and filter pushdown reach the Parquet scan because
nothing here materialises or selects more than the caller asks for.

Tables (one Parquet dataset each):

* ``ticker_list``          ticker, exchange, sector, added_on -- the universe as uploaded
* ``ticker_pages``         ticker, url, fetched_at, http_status, html -- stored page responses
* ``period_availability``  ticker, period_label, shares_outstanding_eop, load_date -- scrape history
* ``doc_store``            object_key, body, modified_at -- staged statement documents
* ``doc_fetches``          request_id, ticker, requested_at, logged_at, http_status, body, error
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("ticker_list", "ticker_pages", "period_availability", "doc_store", "doc_fetches")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def ticker_list(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ticker_list")


def ticker_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ticker_pages")


def period_availability(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "period_availability")


def doc_store(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "doc_store")


def doc_fetches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "doc_fetches")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer files than the cluster has task slots.

    CPU-heavy per-row work (JSON and HTML parsing) on a small file would
    otherwise run in one or two tasks.  A large table has more files than the
    cluster has slots and is returned unchanged, so no shuffle is added at
    scale.  Only file names are looked at; no job runs.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) < slots:
        return df.repartition(slots)
    return df
