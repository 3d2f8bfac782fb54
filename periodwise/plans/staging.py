"""Picking up changed document files: only new and replaced ones are read, and each ticker's loaded quarter is kept.

The list of files seen, with their size, time of writing and newest loaded quarter, is stored as a new version after each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodwise.functions.names import object_key
from periodwise.functions.periods import year_month_to_date
from periodwise.operators.documents import document_blocks
from periodwise.sources.document_files import LISTING, list_documents, read_documents
from periodwise.sources.snapshots import SnapshotStore


def loaded_quarters(documents: DataFrame) -> DataFrame:
    """(ticker, latest_loaded) of documents (ticker, body) with quarterly periods."""
    blocks = document_blocks(documents.select(object_key(F.col("ticker")).alias("object_key"), "body"))
    dates = F.transform("fiscal_year", year_month_to_date)
    return blocks.where("frequency = 'quarterly'").select("ticker", F.array_max(dates).alias("latest_loaded"))


def refresh_staging(spark: SparkSession, folder: str, state: str) -> DataFrame:
    """One row per file now in the folder: ticker, change since the last run (new, replaced, unchanged) and latest_loaded.

    ``state`` holds the lists of earlier runs; without one, every file is new.  Files that are gone are forgotten.
    """
    store = SnapshotStore(spark, state)
    seen = store.read()
    if seen is None:
        seen = spark.createDataFrame([], f"{LISTING}, latest_loaded date, change string")
    before = seen.select("ticker", F.struct("size", "modified_ns").alias("before"), F.col("latest_loaded").alias("known"))
    change = (
        F.when(F.col("before").isNull(), "new").when(F.col("before") != F.struct("size", "modified_ns"), "replaced").otherwise("unchanged")
    )
    files = list_documents(spark, folder).join(before, "ticker", "left").withColumn("change", change)

    touched = files.where("change != 'unchanged'").select("ticker", "file")
    fresh = files.join(loaded_quarters(read_documents(touched, folder)), "ticker", "left")
    latest = F.when(F.col("change") == "unchanged", F.col("known")).otherwise(F.col("latest_loaded"))
    version = store.write(fresh.select("ticker", "file", "size", "modified_ns", latest.alias("latest_loaded"), "change"))
    return store.read(version).select("ticker", "change", "latest_loaded")
