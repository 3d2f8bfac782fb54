"""The ticker universe: the uploaded list, its cleaning, and where each ticker stands.

Tickers are case- and blank-sensitive text everywhere; the list is the only
input that is trimmed, and only where a job says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodwise.functions.names import page_url
from periodwise.functions.periods import trim_blanks
from periodwise.sources.snapshots import CSV_READING, CSV_WRITING


def ticker_universe_scan(ticker_list: DataFrame) -> DataFrame:
    """The ticker column as stored: text, no inference, no cleaning, every row kept."""
    return ticker_list.select(F.col("ticker").cast("string").alias("ticker"))


def write_ticker_csv(ticker_list: DataFrame, path: str) -> None:
    """The universe list as the headed CSV file in which it is uploaded."""
    ticker_list.write.options(**CSV_WRITING).csv(path)


def read_ticker_csv(spark: SparkSession, path: str) -> DataFrame:
    """The tickers of a headed CSV universe list, as text only (``NA``, ``0712`` and ``1E5`` stay as they are)."""
    return spark.read.options(**CSV_READING).csv(path).select(F.col("ticker").cast("string"))


def trimmed_universe(ticker_list: DataFrame) -> DataFrame:
    """List rows with usable tickers: trimmed at both ends, NULL and empty results dropped."""
    t = trim_blanks(F.col("ticker"))
    return ticker_list.select(t.alias("ticker"), "exchange", "sector").where(
        F.col("ticker").isNotNull() & (F.col("ticker") != "")
    )


def clean_ticker_universe(ticker_list: DataFrame) -> DataFrame:
    """Distinct usable tickers with how many list rows and distinct venues give each."""
    return trimmed_universe(ticker_list).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("listings"), F.countDistinct("exchange").alias("venues")
    )


def page_request_urls(ticker_list: DataFrame) -> DataFrame:
    """Share-count page URL per list row (untrimmed ticker, repeats kept)."""
    rows = ticker_list.where(F.col("ticker").isNotNull())
    return rows.select("ticker", page_url(F.col("ticker")).alias("url"))


def orphan_documents(scanned_documents: DataFrame, ticker_list: DataFrame) -> DataFrame:
    """Stored documents whose ticker matches no trimmed list ticker."""
    listed = ticker_list.select(trim_blanks(F.col("ticker")).alias("ticker")).where(F.col("ticker").isNotNull())
    return scanned_documents.select("object_key", "ticker").join(listed, "ticker", "left_anti").select(
        "object_key", "ticker"
    )


def coverage_report(
    ticker_list: DataFrame,
    pages: DataFrame,
    usable_pages: DataFrame,
    availability: DataFrame,
    scanned_documents: DataFrame,
    quarterly_rows: DataFrame,
    stale: DataFrame,
) -> DataFrame:
    """Per ticker, its presence in every stage of the pipeline.

    Each source contributes narrow rows (ticker, flags...) that are unioned and
    reduced by one aggregation on ticker: one shuffle, map-side combined, so the
    hot ticker's many page and availability rows collapse before the exchange.
    """
    false = F.lit(False)
    zero = F.lit(0).cast("bigint")

    def part(df: DataFrame, **flags) -> DataFrame:
        cols = {
            "listed": false,
            "paged": false,
            "usable_page": false,
            "available": false,
            "stored": false,
            "valid_doc": false,
            "quarterly_rows": zero,
            "stale": false,
        }
        cols.update(flags)
        return df.select("ticker", *[c.alias(k) for k, c in cols.items()])

    parts = [
        part(ticker_list.select("ticker"), listed=F.lit(True)),
        part(pages.select("ticker"), paged=F.lit(True)),
        part(usable_pages.select("ticker"), usable_page=F.lit(True)),
        part(availability.select("ticker"), available=F.lit(True)),
        part(scanned_documents.select("ticker", "valid"), stored=F.lit(True), valid_doc=F.col("valid")),
        part(quarterly_rows.select("ticker", "rows"), quarterly_rows=F.col("rows").cast("bigint")),
        part(stale.select("ticker"), stale=F.lit(True)),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    union = union.where(F.col("ticker").isNotNull())
    return union.groupBy("ticker").agg(
        F.bool_or("listed").alias("listed"),
        F.bool_or("paged").alias("paged"),
        F.bool_or("usable_page").alias("usable_page"),
        F.bool_or("available").alias("available"),
        F.bool_or("stored").alias("stored"),
        F.bool_or("valid_doc").alias("valid_doc"),
        F.sum("quarterly_rows").cast("bigint").alias("quarterly_rows"),
        F.bool_or("stale").alias("stale"),
    )


# DuckDB SQL stating the same results, over the table ``ticker_list``, used to check the jobs above.
TICKER_UNIVERSE_SCAN_SQL = "SELECT ticker FROM ticker_list"

PAGE_REQUEST_URLS_SQL = """
SELECT ticker, replace('https://data.example.net/term/shares/' || ticker || '/shares-outstanding/', ' ', '%20') AS url
FROM ticker_list WHERE ticker IS NOT NULL
"""

CLEAN_TICKER_UNIVERSE_SQL = """
SELECT trim(ticker, E' \\t\\n\\r') AS ticker, count(*) AS listings, count(DISTINCT exchange) AS venues
FROM ticker_list
WHERE ticker IS NOT NULL AND trim(ticker, E' \\t\\n\\r') <> ''
GROUP BY 1
"""
