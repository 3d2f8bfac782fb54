"""Jobs over the log of statement-document requests.

A request succeeds when it returned status 200 with a body and no error text;
the body's content is not judged here, so an error document sent with 200 is a
success.  "Last" always means greatest ``requested_at``, ties broken by the
greater ``request_id``.  Per-ticker results are map-side-combinable
aggregations (``max_by`` over an ordering struct), so a ticker that holds a
large share of the log is reduced inside each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodwise.functions.names import object_key
from periodwise.functions.periods import utc_month
from periodwise.operators.graphs import join_per_key

MONTHLY_QUOTA = 2000


def is_success(df_or_prefix: str = "") -> Column:
    p = df_or_prefix
    return (F.col(f"{p}http_status") == 200) & F.col(f"{p}body").isNotNull() & F.col(f"{p}error").isNull()


def _order() -> Column:
    return F.struct("requested_at", "request_id")


def fetch_outcome_summary(fetches: DataFrame) -> DataFrame:
    ok = F.coalesce(is_success(), F.lit(False))
    agg = fetches.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(ok, 1)).alias("successes"),
        F.max("requested_at").alias("last_requested_at"),
        F.max_by(F.struct(F.col("http_status").alias("s"), F.col("error").alias("e"), ok.alias("ok")), _order()).alias("last"),
    )
    return agg.select(
        "ticker",
        "requests",
        "successes",
        "last_requested_at",
        F.col("last.s").alias("last_status"),
        F.col("last.e").alias("last_error"),
        F.col("last.ok").alias("last_ok"),
    )


def monthly_quota_usage(fetches: DataFrame, quota: int = MONTHLY_QUOTA) -> DataFrame:
    ok = F.coalesce(is_success(), F.lit(False))
    agg = fetches.groupBy(utc_month("requested_at").alias("month")).agg(
        F.count(F.lit(1)).alias("calls"), F.count(F.when(~ok, 1)).alias("failed")
    )
    return agg.select("month", "calls", "failed", (F.col("calls") > quota).alias("over_quota"))


def retry_failed_fetches(fetches: DataFrame, stale: DataFrame) -> DataFrame:
    """Worklisted tickers whose last request failed, with the failures since their last success.

    Step 1 reduces each ticker to its last request and last success (partial
    aggregation).  Step 2 counts the requests after the last success.  Both join
    the log to one row per ticker; a ticker's requests are dealt over several
    partitions, and bodies are reduced to a flag first.
    """
    ok = F.col("ok")
    log = fetches.select("ticker", "requested_at", "request_id", "http_status", "error", F.coalesce(is_success(), F.lit(False)).alias("ok"))
    rel = join_per_key(log, stale.select("ticker").distinct(), "ticker", "inner")
    per = rel.groupBy("ticker").agg(
        F.max_by(F.struct(F.col("http_status").alias("s"), F.col("error").alias("e"), ok.alias("ok")), _order()).alias("last"),
        F.max(F.when(ok, _order())).alias("last_success"),
    ).where(~F.col("last.ok"))
    counted = (
        join_per_key(rel, per.select("ticker", "last_success"), "ticker", "inner")
        .where(F.col("last_success").isNull() | (_order() > F.col("last_success")))
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("failures_in_row"))
    )
    return per.join(counted, "ticker").select(
        "ticker", F.col("last.s").alias("last_status"), F.col("last.e").alias("last_error"), "failures_in_row"
    )


def document_object_keys(fetches: DataFrame) -> DataFrame:
    """Object key per fetched ticker and the ticker recovered from it (lossless: no encoding)."""
    from periodwise.functions.names import ticker_from_key

    tickers = fetches.select("ticker").distinct()
    keyed = tickers.select("ticker", object_key(F.col("ticker")).alias("object_key"))
    return keyed.select("ticker", "object_key", ticker_from_key(F.col("object_key")).alias("ticker_back"))


# DuckDB SQL stating the same results, over the table ``doc_fetches``, used to check the jobs above.
MONTHLY_QUOTA_USAGE_SQL = """
SELECT strftime(requested_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*) AS calls,
       count(*) FILTER (WHERE NOT coalesce(http_status = 200 AND body IS NOT NULL AND error IS NULL, false)) AS failed,
       count(*) > 2000 AS over_quota
FROM doc_fetches GROUP BY 1
"""

FETCH_OUTCOME_SUMMARY_SQL = """
WITH ranked AS (
  SELECT *, coalesce(http_status = 200 AND body IS NOT NULL AND error IS NULL, false) AS ok,
         row_number() OVER (PARTITION BY ticker ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM doc_fetches)
SELECT ticker,
       count(*) AS requests,
       count(*) FILTER (WHERE ok) AS successes,
       max(requested_at) AS last_requested_at,
       max(http_status) FILTER (WHERE rn = 1) AS last_status,
       max(error) FILTER (WHERE rn = 1) AS last_error,
       bool_or(ok) FILTER (WHERE rn = 1) AS last_ok
FROM ranked GROUP BY ticker
"""

DOCUMENT_OBJECT_KEYS_SQL = """
SELECT ticker, 'statements/' || ticker || '.json' AS object_key, ticker AS ticker_back
FROM (SELECT DISTINCT ticker FROM doc_fetches)
"""
