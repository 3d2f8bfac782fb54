"""Retries of every page URL, kept up to date while responses arrive as a stream.

An attempt succeeds if it brought status 200 and a page.  A URL's attempts form rounds: a success or the tenth failure ends
one, and the next attempt begins another.  Spark keeps the open round of each URL as state, so a restarted stream goes on
counting where it stopped.  The rounds are stored in hash buckets of the URL, and a batch rewrites only those it touches.

Responses arrive in order of ``fetched_at``; within a micro-batch they are put in order here.  A response stored twice counts
once, also when a micro-batch ends between the two.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from periodwise.operators.graphs import stored
from periodwise.session import ship_package
from periodwise.sources.buckets import BucketStore
from periodwise.streaming.state import first_version, start

ATTEMPTS = 10
RETRY_AFTER = dt.timedelta(seconds=60)
TABLE = "page_retries"

#: times are in microseconds; ``seen`` holds the responses of the latest time
OPEN_ROUND = "round int, attempts int, first_us bigint, last_us bigint, outcome string, seen array<bigint>"
ROUND = "url string, round int, attempts int, first_us bigint, last_us bigint, state string"


def follow_url(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Continue a URL's rounds with the responses of one micro-batch; the rounds that changed."""
    number, attempts, first, last, outcome, seen = state.get if state.exists else (0, 0, 0, -1, "done", [])
    seen = set(seen)
    responses = pd.concat(batches).sort_values(["at_us", "status", "page"])
    changed: dict[int, tuple] = {}
    for at, status, page, response in responses[["at_us", "status", "page", "response"]].itertuples(index=False):
        if at == last and response in seen:
            continue
        seen = {*seen, response} if at == last else {response}
        if outcome != "waiting":
            number, attempts, first = number + 1, 0, at
        attempts, last = attempts + 1, at
        outcome = "done" if status == 200 and page else "given_up" if attempts == ATTEMPTS else "waiting"
        changed[number] = (*key, number, attempts, first, last, outcome)
    state.update((number, attempts, int(first), int(last), outcome, [int(r) for r in seen]))
    yield pd.DataFrame(list(changed.values()), columns=["url", "round", "attempts", "first_us", "last_us", "state"])


def page_retries_stream(
    spark: SparkSession, pages: DataFrame, store_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Follow the stored page responses (url, fetched_at, http_status, html, ...) as they arrive."""
    ship_package(spark)
    # the pages themselves stay behind: only whether there was one matters
    narrow = pages.where("url IS NOT NULL AND fetched_at IS NOT NULL").select(
        "url",
        F.unix_micros("fetched_at").alias("at_us"),
        F.coalesce("http_status", F.lit(-1)).alias("status"),
        F.col("html").isNotNull().alias("page"),
        F.xxhash64(*[F.struct(c) for c in pages.columns]).alias("response"),
    )
    rounds = narrow.groupBy("url").applyInPandasWithState(follow_url, ROUND, OPEN_ROUND, "update", GroupStateTimeout.NoTimeout)
    store = BucketStore(spark, store_root)
    first = first_version(spark, store.versions, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not store.versions.is_committed(first + batch_id):
            store.put(TABLE, stored(batch, "page_rounds"), "url", "round", number=first + batch_id)

    return start(rounds, "update", apply, checkpoint, available_now)


def read_retries(spark: SparkSession, store_root: str) -> DataFrame:
    """One row per URL and round; waiting ones tell when their next attempt is due."""
    rows = BucketStore(spark, store_root).read(TABLE)
    if rows is None:
        rows = spark.createDataFrame([], ROUND)
    last = F.timestamp_micros("last_us")
    return rows.select(
        "url",
        "round",
        "attempts",
        F.timestamp_micros("first_us").alias("first_at"),
        last.alias("last_at"),
        "state",
        F.when(F.col("state") == "waiting", last + F.lit(RETRY_AFTER)).alias("next_attempt_at"),
    )
