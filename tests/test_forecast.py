"""Held-out check of the next-period forecast: hide each ticker's newest quarter and predict it."""

import os
import statistics

from pyspark.sql import functions as F

from periodwise.operators.availability import period_first_seen
from periodwise.operators.statement_stats import next_period_forecast
from periodwise.sources import tables as tb


def test_forecast_beats_quarter_end_on_held_out_quarters(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    seen = period_first_seen(tb.period_availability(spark, base))
    newest = seen.groupBy("ticker").agg(F.max("period").alias("held_out"))
    history = seen.join(newest, "ticker").where(F.col("period") < F.col("held_out")).drop("held_out")
    forecast = next_period_forecast(history).where(F.col("history") >= 1)
    first_scrape = seen.groupBy("ticker").agg(F.min("first_seen").alias("first_scrape"))
    truth = (
        seen.join(newest, "ticker")
        .join(first_scrape, "ticker")
        .where((F.col("period") == F.col("held_out")) & (F.col("first_seen") > F.col("first_scrape")))
    )
    scored = forecast.join(truth.select("ticker", F.col("period").alias("next_period"), "first_seen"), ["ticker", "next_period"])
    rows = scored.select(
        F.abs(F.datediff(F.to_date("first_seen"), "expected_first_seen")).alias("err"),
        F.abs(F.datediff(F.to_date("first_seen"), F.last_day("next_period"))).alias("naive"),
    ).collect()
    assert len(rows) > 20
    assert statistics.median(r.err for r in rows) <= statistics.median(r.naive for r in rows)
