"""Jobs over the availability history (the accumulated scrape snapshots).

Each scrape of a ticker adds up to five (period label, value) rows stamped with
one ``load_date``; old snapshots are never removed.  One ticker can hold a large
share of the rows, so every job here aggregates with map-side partial
aggregation before its shuffle and never joins the raw history back to a
per-ticker result (that would put the hot ticker's rows in one task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodwise.functions.periods import month_label_to_date, trim_blanks, utc_date

# Relative standard deviation for the distinct-ticker sketch; keeps every count well inside 2 %.
DISTINCT_SKETCH_RSD = 0.004


def availability_scan(availability: DataFrame) -> DataFrame:
    """Every snapshot row with the declared columns plus the parsed period (NULL when unparsable)."""
    return availability.select(
        "ticker",
        F.col("period_label").alias("label"),
        F.col("shares_outstanding_eop").alias("value"),
        "load_date",
        month_label_to_date("period_label").alias("period"),
    )


def parse_month_labels(availability: DataFrame) -> DataFrame:
    """Each distinct stored label with the date it parses to."""
    labels = availability.where(F.col("period_label").isNotNull()).select(F.col("period_label").alias("label")).distinct()
    return labels.select("label", month_label_to_date("label").alias("period"))


def latest_available_period(availability: DataFrame) -> DataFrame:
    """Newest parsable period per ticker over all snapshots; NULL when no label parses."""
    return availability.groupBy("ticker").agg(F.max(month_label_to_date("period_label")).alias("latest"))


def availability_latest_snapshot(availability: DataFrame) -> DataFrame:
    """Rows of each ticker's most recent scrape, exact repeats removed.

    Aggregated in two map-side-combinable steps: first each scrape's distinct
    rows (a scrape holds a handful of rows), then the scrape with the greatest
    load_date per ticker.  No join back to the history.
    """
    per_scrape = availability.groupBy("ticker", "load_date").agg(
        F.collect_set(F.struct("period_label", "shares_outstanding_eop")).alias("rows")
    )
    latest = per_scrape.groupBy("ticker").agg(F.max_by("rows", "load_date").alias("rows"), F.max("load_date").alias("load_date"))
    return latest.select("ticker", F.explode("rows").alias("r"), "load_date").select(
        "ticker", "r.period_label", "r.shares_outstanding_eop", "load_date"
    )


def availability_duplicates(availability: DataFrame) -> DataFrame:
    """Per ticker, how many of its rows are exact repeats (NULLs compare equal)."""
    per_row = availability.groupBy("ticker", "period_label", "shares_outstanding_eop", "load_date").count()
    per_ticker = per_row.groupBy("ticker").agg(
        F.sum("count").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_ticker.select(
        "ticker", "total_rows", "distinct_rows", (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows")
    ).where(F.col("duplicate_rows") > 0)


def period_first_seen(availability: DataFrame) -> DataFrame:
    """When each (ticker, quarter) first and last showed on the page, in how many scrapes, and the lag."""
    rows = availability.select("ticker", month_label_to_date("period_label").alias("period"), "load_date").where(
        F.col("period").isNotNull()
    )
    agg = rows.groupBy("ticker", "period").agg(
        F.min("load_date").alias("first_seen"),
        F.max("load_date").alias("last_seen"),
        F.countDistinct("load_date").alias("snapshots"),
    )
    return agg.select(
        "ticker",
        "period",
        "first_seen",
        "last_seen",
        "snapshots",
        F.datediff(utc_date("first_seen"), F.last_day("period")).alias("lag_days"),
    )


def decimal_number(text: Column) -> Column:
    """Share-count text as a number: trimmed, thousands separators removed; NULL if not a plain decimal."""
    s = F.regexp_replace(trim_blanks(text), ",", "")
    return F.when(s.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), s.cast("double"))


def shares_outstanding_series(availability: DataFrame) -> DataFrame:
    """Numeric share count per (ticker, quarter) from the most recent scrape showing it.

    ``max(struct(load_date, shares))`` picks the latest load date and, among its
    rows, the largest number (NULL sorts lowest), in one partial aggregation.
    """
    rows = availability.select(
        "ticker",
        month_label_to_date("period_label").alias("period"),
        "load_date",
        decimal_number(F.col("shares_outstanding_eop")).alias("shares"),
    ).where(F.col("period").isNotNull())
    best = rows.groupBy("ticker", "period").agg(F.max(F.struct("load_date", "shares")).alias("b"))
    return best.select("ticker", "period", F.col("b.shares").alias("shares"), F.col("b.load_date").alias("load_date"))


def approx_distinct_tickers_per_period(availability: DataFrame, rsd: float = DISTINCT_SKETCH_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct tickers showing each parsable period."""
    rows = availability.select(month_label_to_date("period_label").alias("period"), "ticker").where(
        F.col("period").isNotNull()
    )
    return rows.groupBy("period").agg(F.approx_count_distinct("ticker", rsd).cast("double").alias("approx_tickers"))


def append_snapshot(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """History followed by today's scrape rows; a union that keeps every row and duplicate."""
    cols = ["ticker", "period_label", "shares_outstanding_eop", "load_date"]
    return history.select(*cols).unionByName(snapshot.select(*cols))


def compact_history(availability: DataFrame) -> DataFrame:
    """The first and the last scrape of each (ticker, label, value); those in between show nothing that these do not.

    First and last sightings, newest rows and newest periods stay what they are, so the worklist does too.
    """
    kept = availability.groupBy("ticker", "period_label", "shares_outstanding_eop").agg(
        F.array_distinct(F.array(F.min("load_date"), F.max("load_date"))).alias("times")
    )
    return kept.select("ticker", "period_label", "shares_outstanding_eop", F.explode("times").alias("load_date"))


# DuckDB SQL stating the same results, over the table ``period_availability``, used to check the jobs above.
# A month label parses when, trimmed and upper-cased, it is a known three-letter month plus two digits.
_MONTH_SQL = """
CASE WHEN regexp_full_match(upper(trim({c})), '(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)[0-9]{{2}}')
THEN make_date(
  CASE WHEN CAST(right(trim({c}), 2) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END + CAST(right(trim({c}), 2) AS INTEGER),
  CAST((strpos('JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC', upper(left(trim({c}), 3))) + 2) / 3 AS INTEGER), 1)
END"""

LATEST_AVAILABLE_PERIOD_SQL = f"""
SELECT ticker, max({_MONTH_SQL.format(c='period_label')}) AS latest
FROM period_availability GROUP BY ticker
"""

PARSE_MONTH_LABELS_SQL = f"""
SELECT label, {_MONTH_SQL.format(c='label')} AS period
FROM (SELECT DISTINCT period_label AS label FROM period_availability WHERE period_label IS NOT NULL)
"""

AVAILABILITY_DUPLICATES_SQL = """
SELECT ticker, sum(n) AS total_rows, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows
FROM (SELECT ticker, period_label, shares_outstanding_eop, load_date, count(*) AS n
      FROM period_availability GROUP BY ALL)
GROUP BY ticker HAVING sum(n) > count(*)
"""

COMPACT_HISTORY_SQL = """
SELECT ticker, period_label, shares_outstanding_eop, unnest(list_distinct([min(load_date), max(load_date)])) AS load_date
FROM period_availability GROUP BY ticker, period_label, shares_outstanding_eop
"""
