"""Keeping tables current from streams.

Each job reads a streaming DataFrame (any Structured Streaming source; a
folder of Parquet files in the tests) and keeps a versioned snapshot store up
to date with ``foreachBatch``:

* a checkpoint's micro-batches write successive store versions, from the first
  one that was free when it began, and a version that is already committed is not
  rewritten, so a batch replayed after a restart applies nothing twice;
* a version becomes visible only when committed, so readers never see a
  half-applied batch;
* the streaming checkpoint (offsets, state store) lets a stopped query resume
  where it left off.

Results are merges that do not depend on arrival order: per-ticker maxima,
per-(day, outcome) counts, and the document upsert, whose tie rules make the
newest version win whatever order the log arrives in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from periodwise.functions.periods import month_label_to_date, utc_date
from periodwise.plans.document_store import fold_documents, load_documents, newer_documents, put_documents
from periodwise.sources.snapshots import PartStore, SnapshotStore, path_exists

# Event-time lateness accepted before a day's counts are final (outcomes are logged up to 5 days late).
DEFAULT_LATENESS = "7 days"
# Batches whose documents lie beside the store before all of it is written anew.
BATCHES_BESIDE = 50


def first_version(spark: SparkSession, store: SnapshotStore, checkpoint: str) -> int:
    """The store version of a checkpoint's first batch, kept with the checkpoint.

    Batch ids restart with every new checkpoint; its versions follow those the store already holds.
    """
    path = f"{checkpoint.rstrip('/')}/first-version"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.range(1).select(F.lit((store.current_version() or 0) + 1).alias("version")).write.mode("append").parquet(path)
    return spark.read.parquet(path).agg(F.max("version")).first()[0]


def _versioned_apply(spark: SparkSession, store_root: str, checkpoint: str, merge):
    store = SnapshotStore(spark, store_root)
    first = first_version(spark, store, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = first + batch_id
        if store.is_committed(version):
            return
        previous = store.read()
        store.write(merge(previous, batch), version)

    return apply


def start(df: DataFrame, mode: str, apply, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_available_stream(
    spark: SparkSession, availability: DataFrame, store_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Latest parsable period per ticker; a late, stale snapshot never lowers it."""
    agg = availability.select("ticker", month_label_to_date("period_label").alias("period")).groupBy("ticker").agg(
        F.max("period").alias("latest")
    )

    def merge(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
        batch = batch.select("ticker", "latest")
        if previous is None:
            return batch
        both = previous.select("ticker", "latest").unionByName(batch)
        return both.groupBy("ticker").agg(F.max("latest").alias("latest"))

    return start(agg, "update", _versioned_apply(spark, store_root, checkpoint, merge), checkpoint, available_now)


def fetch_outcome(status: F.Column, body: F.Column, error: F.Column) -> F.Column:
    return (
        F.when((status == 200) & body.isNotNull() & error.isNull(), "success")
        .when(status == 429, "quota")
        .when((status >= 500) & (status <= 599), "server")
        .when(status.isNull(), "timeout")
        .otherwise("other")
    )


def daily_fetch_counts_stream(
    spark: SparkSession,
    fetches: DataFrame,
    store_root: str,
    checkpoint: str,
    lateness: str = DEFAULT_LATENESS,
    available_now: bool = True,
) -> StreamingQuery:
    """Requests per UTC request day and outcome; late outcomes count in their request day."""
    agg = (
        fetches.withWatermark("requested_at", lateness)
        .select(
            "requested_at",
            fetch_outcome(F.col("http_status"), F.col("body"), F.col("error")).alias("outcome"),
        )
        .groupBy(F.window("requested_at", "1 day").alias("w"), "outcome")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(utc_date(F.col("w.start")).alias("day"), "outcome", "requests")
    )

    def merge(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
        if previous is None:
            return batch
        kept = previous.join(batch.select("day", "outcome"), ["day", "outcome"], "left_anti")
        return kept.unionByName(batch)

    return start(agg, "update", _versioned_apply(spark, store_root, checkpoint, merge), checkpoint, available_now)


def document_upsert_stream(
    spark: SparkSession,
    initial_store: DataFrame,
    fetches: DataFrame,
    store_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply the fetch log to the document store batch by batch, starting from ``initial_store``.

    A batch stores only the documents that it replaces or adds; every ``BATCHES_BESIDE`` batches they are folded into the store.
    """
    store = PartStore(spark, store_root)
    if not store.parts():
        load_documents(store, initial_store)
    first = first_version(spark, store.versions, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if len(store.parts()) > BATCHES_BESIDE:
            fold_documents(store)
        put_documents(store, newer_documents(store, batch), f"batch-{first + batch_id}")

    return start(fetches, "append", apply, checkpoint, available_now)


def read_current(spark: SparkSession, store_root: str) -> DataFrame | None:
    return SnapshotStore(spark, store_root).read()
