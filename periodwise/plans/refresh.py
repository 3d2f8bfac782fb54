"""The daily load cycle: what is stale, ask for it, merge the answers, bring the statement tables up to date.

Order of the steps and why:

1. Today's scrape joins the availability history, so that a quarter first shown
   today counts.
2. The worklist compares that history with the loaded quarters that the last
   statement build left behind; no document is parsed for it.  It is stored before
   any request, so what this run asks for no longer changes.
3. Each worklisted ticker is requested once, through a journal that stores every
   answer before it is used (``RequestJournal``).
4. Answers newer than the stored documents are stored beside them and take their place.
5. The statement tables are brought up to date for the replaced documents.

Every step stores its result below ``run_dir`` or as a new version in the
warehouse.  A run that was stopped is started again with the same ``run_dir``; it
skips finished steps and repeats no call.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodwise.functions.names import api_url, ticker_from_key
from periodwise.operators import freshness as fr
from periodwise.operators.availability import latest_available_period
from periodwise.operators.fetch import RequestJournal, Transport
from periodwise.operators.fetch_log import is_success
from periodwise.plans import document_store as ds
from periodwise.plans.statements import build_statements, read_loaded_quarters, update_statements
from periodwise.sources.snapshots import PartStore, written_once


class Warehouse:
    """The stored tables of one deployment below one folder: availability history, documents and statement tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.history = PartStore(spark, f"{root}/availability")
        self.documents = PartStore(spark, f"{root}/documents")
        self.statements = f"{root}/statements"

    def load(self, availability: DataFrame, doc_store: DataFrame) -> None:
        """Fill an empty warehouse, or replace what it holds."""
        self.history.replace("loaded", availability.select("ticker", "period_label", "shares_outstanding_eop", "load_date"))
        ds.load_documents(self.documents, doc_store)
        build_statements(self.spark, ds.read_documents(self.documents), self.statements)

    def worklist(self) -> DataFrame:
        """Stale tickers with their latest available and loaded periods; before the first build, every ticker is stale."""
        return fr.stale_detail(latest_available_period(self.history.read()), read_loaded_quarters(self.spark, self.statements))


def live_requests(worklist: DataFrame) -> DataFrame:
    """One request per worklisted ticker, for a transport that calls the vendor."""
    return worklist.select(
        F.xxhash64("ticker", F.current_timestamp()).alias("request_id"),
        "ticker",
        api_url(F.col("ticker")).alias("url"),
        F.current_timestamp().alias("requested_at"),
    )


def replayed_requests(fetches: DataFrame, prefer_success: bool = True) -> Callable[[DataFrame], DataFrame]:
    """Requests that ``CachedResponseTransport`` answers from a log of earlier ones.

    The answer is the ticker's newest success or, without one or unless ``prefer_success``, its newest response.  The request takes that
    response's id and time.
    """
    ok = F.coalesce(is_success(), F.lit(False)) & F.lit(prefer_success)
    answer = F.struct("request_id", "requested_at", F.struct("http_status", "body", "error").alias("answer"))
    newest = fetches.groupBy("ticker").agg(F.max_by(answer, F.struct(ok, "requested_at", "request_id")).alias("r"))

    def requests(worklist: DataFrame) -> DataFrame:
        return worklist.join(newest, "ticker", "left").select(
            F.coalesce("r.request_id", F.xxhash64("ticker")).alias("request_id"),
            "ticker",
            api_url(F.col("ticker")).alias("url"),
            F.col("r.requested_at").alias("requested_at"),
            F.array_compact(F.array("r.answer")).alias("cached_answers"),
        )

    return requests


def load_cycle(
    warehouse: Warehouse, run_dir: str, requests: Callable[[DataFrame], DataFrame], transport: Transport, scraped: DataFrame | None = None
) -> DataFrame:
    """Run the cycle and report on each worklisted ticker.

    ``scraped`` are today's availability rows; ``requests`` turns the worklist into requests (``live_requests`` or
    ``replayed_requests``).  Columns: ticker, latest_available, loaded_before, loaded_after, replaced, still_stale.
    """
    spark = warehouse.spark
    run = run_dir.rstrip("/").rpartition("/")[2]
    if scraped is not None:
        warehouse.history.add(run, scraped)
    worklist = written_once(spark, f"{run_dir}/worklist", warehouse.worklist)
    responses = RequestJournal(spark, f"{run_dir}/requests").run(requests(worklist), transport)

    newer = written_once(spark, f"{run_dir}/replaced", lambda: ds.newer_documents(warehouse.documents, responses))
    ds.put_documents(warehouse.documents, newer, run)
    update_statements(spark, newer, warehouse.statements)

    replaced = newer.select(ticker_from_key(F.col("object_key")).alias("ticker"), F.lit(True).alias("replaced"))
    after = read_loaded_quarters(spark, warehouse.statements).withColumnRenamed("latest", "loaded_after")
    report = worklist.join(after, "ticker", "left").join(replaced, "ticker", "left")
    return report.select(
        "ticker",
        "latest_available",
        F.col("latest_loaded").alias("loaded_before"),
        "loaded_after",
        F.coalesce("replaced", F.lit(False)).alias("replaced"),
        (F.col("loaded_after").isNull() | F.coalesce(F.col("latest_available") > F.col("loaded_after"), F.lit(False))).alias("still_stale"),
    )
