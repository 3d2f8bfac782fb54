"""Cross-ticker statistics over statement cells and availability history.

Quantiles use Spark's mergeable ``percentile_approx`` sketch, so each period's
distribution is summarised per partition and merged after the shuffle instead
of gathering all values of a period in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodwise.functions.periods import trim_blanks, year_month_to_date

# Sketch accuracy: rank error is at most 1 / accuracy of the period's count.
QUANTILE_ACCURACY = 10_000


def metric_quantiles(cells: DataFrame, frequency: str, section: str, metric: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """n and approximate quartiles of one metric per period month, over cells holding a plain decimal."""
    text = trim_blanks(F.col("value"))
    values = (
        cells.where((F.col("frequency") == frequency) & (F.col("section") == section) & (F.col("metric") == metric))
        .select(
            year_month_to_date("fiscal_year").alias("period_month"),
            F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), text.cast("double")).alias("x"),
        )
        .where(F.col("period_month").isNotNull() & F.col("x").isNotNull())
    )
    q = values.groupBy("period_month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return q.select("period_month", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def next_period_forecast(first_seen: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per ticker, when its next quarter should first appear on its page.

    From ``period_first_seen`` rows: the next period is three months after the
    newest quarter seen; its expected first sighting is that quarter's month end
    plus the ticker's median past lag (a mergeable sketch, so a ticker with a
    long history is never gathered in one place).  ``history`` is the number of
    past quarters the median was learned from (quarters already shown by the
    ticker's first scrape are not appearances and are left out);
    ``lag_spread_days`` is the interquartile range of those lags.
    """
    # quarters already on the page at a ticker's first scrape say nothing about publication lag;
    # the window runs over per-(ticker, quarter) rows, a handful per ticker whatever its scrape count
    first_scrape = F.min("first_seen").over(Window.partitionBy("ticker"))
    appeared = first_seen.withColumn("new", F.col("first_seen") > first_scrape)
    per = appeared.groupBy("ticker").agg(
        F.max("period").alias("latest_period"),
        F.count(F.when(F.col("new"), 1)).alias("history"),
        F.percentile_approx(F.when(F.col("new"), F.col("lag_days")), [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    nxt = F.add_months(F.col("latest_period"), 3)
    median = F.col("q")[1]
    return per.select(
        "ticker",
        "latest_period",
        nxt.alias("next_period"),
        median.cast("int").alias("median_lag_days"),
        (F.col("q")[2] - F.col("q")[0]).cast("int").alias("lag_spread_days"),
        F.date_add(F.last_day(nxt), median.cast("int")).alias("expected_first_seen"),
        "history",
    )
