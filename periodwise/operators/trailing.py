"""Trailing-twelve-month totals of quarterly figures, computed inside each document's row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodwise.functions.periods import trim_blanks, year_month_to_date

# The figures that add up over quarters, by section.
TRAILING_METRICS = (
    ("income_statement", "Revenue"),
    ("income_statement", "Net Income"),
    ("cashflow_statement", "Cash Flow from Operations"),
    ("cashflow_statement", "Free Cash Flow"),
)
#: months from a quarter back to the three before it
QUARTERS_BACK = (3, 6, 9)


def plain_number(text: Column) -> Column:
    """The value of a decimal number with an optional sign; NULL for any other text."""
    trimmed = trim_blanks(text)
    return F.when(trimmed.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), trimmed.cast("double"))


def trailing_twelve_months(blocks: DataFrame) -> DataFrame:
    """ticker, metric, period and the sum of its figure with those of the three quarters before it.

    Quarters are found by calendar distance, so a missing one removes every total that needs it.  Periods that stand twice
    in a document are left out.
    """
    dates = F.transform("fiscal_year", year_month_to_date)
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.try_element_at(s, F.lit(m)).alias("values")) for s, m in TRAILING_METRICS])
    rows = blocks.where("frequency = 'quarterly'").select("ticker", dates.alias("dates"), F.explode(metrics).alias("m"))
    once = F.filter(
        F.arrays_zip("dates", F.transform("m.values", plain_number).alias("numbers")),
        lambda x: x["numbers"].isNotNull() & (F.size(F.filter("dates", lambda d: d == x["dates"])) == 1),
    )
    figures = rows.select("ticker", "m.metric", F.map_from_entries(once).alias("figures"))
    each = figures.select("*", F.explode("figures").alias("period", "figure"))
    ttm = F.col("figure")
    for months in QUARTERS_BACK:
        ttm = ttm + F.try_element_at("figures", F.add_months("period", -months))
    return each.select("ticker", "metric", "period", ttm.alias("ttm")).where("ttm IS NOT NULL")
