"""Approximate jobs against exact answers computed in plain Python."""

import math
import os
from collections import defaultdict

from periodwise.plans import jobs
from tests import bruteforce as bf


def test_distinct_tickers_within_two_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    exact = defaultdict(set)
    for r in bf.rows(base, "period_availability"):
        p = bf.month_label(r["period_label"])
        if p is not None:
            exact[p].add(r["ticker"])
    got = {r.period: r.approx_tickers for r in jobs.approx_distinct_tickers_per_period(spark, base).collect()}
    assert set(got) == set(exact)
    for p, tickers in exact.items():
        assert abs(got[p] - len(tickers)) <= 0.02 * len(tickers), p


def test_quartiles_within_rank_error(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    values = defaultdict(list)
    for t, f, s, i, fy, p, m, v in bf.statement_cells(base):
        if f == "quarterly" and s == "valuation_ratios" and m == "PE Ratio" and v is not None:
            x = v.strip()
            month = bf.year_month(fy)
            import re

            if month is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", x):
                values[month].append(float(x))
    got = {r.period_month: r for r in jobs.approx_metric_quantiles(spark, base).collect()}
    assert set(got) == set(values)
    for month, xs in values.items():
        xs.sort()
        n = len(xs)
        row = got[month]
        assert row.n == n
        for q, est in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            lo = xs[max(0, min(n - 1, math.floor((q - 0.01) * n)))]
            hi = xs[max(0, min(n - 1, math.ceil((q + 0.01) * n)))]
            assert lo <= est <= hi, (month, q)
