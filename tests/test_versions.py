"""Figures over time and trailing totals against plain Python."""

import os
import random
import re

import pytest

from periodwise.operators import versions
from periodwise.plans import jobs
from tests import bruteforce as bf
from tests.compare import assert_same_rows


def folders(data_dir):
    return [path for path in (os.path.join(data_dir, sub) for sub in ("sf0.01", "odd")) if os.path.isdir(path)]


def figures(doc):
    """(frequency, section, fiscal_year, metric) -> value, without labels that are None or stand twice."""
    found = {}
    cells = bf.cells_of("", doc)
    for _, frequency, section, _, label, _, metric, value in cells:
        if label is not None and [fy for _, fy, _ in bf.periods(doc, frequency)].count(label) == 1:
            found[frequency, section, label, metric] = value
    return found


def counted_versions(base):
    """ticker -> [(time, figures)] in order."""
    best = {}
    bodies = [(bf.doc_ticker(r["object_key"]), bf.naive(r["modified_at"]), -1, r["body"]) for r in bf.rows(base, "doc_store")]
    bodies += [(r["ticker"], bf.naive(r["requested_at"]), r["request_id"], r["body"]) for r in bf.rows(base, "doc_fetches") if bf.success(r)]
    for ticker, at, request, body in bodies:
        doc = bf.parse_doc(body)[0]
        if ticker is not None and doc is not None and bf.cells_of("", doc):
            if (ticker, at) not in best or request > best[ticker, at][0]:
                best[ticker, at] = request, figures(doc)
    versions = {}
    for (ticker, at), (_, found) in sorted(best.items()):
        versions.setdefault(ticker, []).append((at, found))
    return versions


def test_history_shows_what_was_known_at_any_time(spark, data_dir):
    r = random.Random(1)
    for base in folders(data_dir):
        versions = counted_versions(base)
        spans = {}
        for row in jobs.statement_history(spark, base).collect():
            spans.setdefault(row.ticker, []).append(row)
        assert set(spans) == {t for t, found in versions.items() if any(f for _, f in found)}
        for ticker, found in versions.items():
            times = [at for at, _ in found]
            for at in {*times, *r.choices(times, k=2)}:
                known = [f for t, f in found if t <= at][-1]
                shown = [s for s in spans.get(ticker, []) if s.valid_from <= at and (s.valid_to is None or s.valid_to > at)]
                assert {(s.frequency, s.section, s.fiscal_year, s.metric): s.value for s in shown} == known
                assert len(shown) == len(known)
            # runs are as long as they can be
            joined = {}
            for s in sorted(spans.get(ticker, []), key=lambda s: s.valid_from):
                key = s.frequency, s.section, s.fiscal_year, s.metric
                assert joined.get(key) != (s.valid_from, s.value)
                joined[key] = s.valid_to, s.value


def test_history_of_many_versions_is_the_same_in_small_groups(spark, data_dir, monkeypatch):
    base = os.path.join(data_dir, "sf0.001")
    whole = jobs.statement_history(spark, base).collect()
    monkeypatch.setattr(versions, "TOGETHER", 1)
    assert_same_rows(jobs.statement_history(spark, base), whole)


def test_trailing_totals(spark, data_dir):
    for base in folders(data_dir):
        expected = []
        for ticker, doc in bf.valid_docs(bf.rows(base, "doc_store")).items():
            months = [bf.year_month(fy) for _, fy, _ in bf.periods(doc, "quarterly")]
            numbers = {}
            for _, frequency, section, i, _, _, metric, value in bf.cells_of(ticker, doc):
                listed = (section, metric) in {
                    ("income_statement", "Revenue"), ("income_statement", "Net Income"),
                    ("cashflow_statement", "Cash Flow from Operations"), ("cashflow_statement", "Free Cash Flow"),
                }
                if frequency == "quarterly" and listed and months[i] and months.count(months[i]) == 1:
                    if value is not None and re.fullmatch(r"[+-]?\d+(\.\d+)?", value.strip()):
                        numbers.setdefault(metric, {})[months[i].year * 12 + months[i].month - 1] = float(value)
            for metric, by_month in numbers.items():
                for m in by_month:
                    if all(m - back in by_month for back in (3, 6, 9)):
                        period = next(d for d in months if d and d.year * 12 + d.month - 1 == m)
                        expected.append((ticker, metric, period, sum(by_month[m - back] for back in (0, 3, 6, 9))))
        found = jobs.trailing_twelve_months(spark, base)
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().toString()
        got = {tuple(row[:3]): row.ttm for row in found.collect()}
        assert expected and set(got) == {row[:3] for row in expected}
        assert all(got[row[:3]] == pytest.approx(row[3]) for row in expected)
