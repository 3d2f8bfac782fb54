"""Jobs with side effects: fetching, snapshots, the refresh cycle, streams and alias groups.

Transports, tickers and page texts below are made up for the tests.
"""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from periodwise.operators.graphs import connected_components
from periodwise.operators.fetch import fetch_with_retry
from periodwise.plans import jobs
from periodwise.plans.document_store import read_documents
from periodwise.sources import tables as tb
from tests.compare import assert_same_rows

T0 = dt.datetime(2026, 1, 1, 12, 30, 45, 123456)


class FlakyTransport:
    """Fails a fixed number of times per URL before answering (invented behaviour for the test)."""

    def __init__(self, failures):
        self.failures = failures
        self.seen = {}

    def __call__(self, request):
        url = request["url"]
        self.seen[url] = self.seen.get(url, 0) + 1
        if self.seen[url] <= self.failures[url]:
            raise ConnectionError("made-up outage")
        return 200, f"page of {url}", None


def test_fetch_retry_attempts(spark):
    reqs = spark.createDataFrame([("A", "u/A"), ("B", "u/B"), ("C", "u/C")], "ticker string, url string")
    log = fetch_with_retry(reqs, FlakyTransport({"u/A": 0, "u/B": 2, "u/C": 99}), attempts=10, retry_delay=0, pause=0)
    got = {r.ticker: (r.attempts, r.body is not None, r.error is not None) for r in log.collect()}
    assert got == {"A": (1, True, False), "B": (3, True, False), "C": (10, False, True)}


def _components_bruteforce(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return [(n, min(g)) for g in groups.values() for n in g]


def test_connected_components_match_union_find(spark):
    rnd = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    # a long chain plus random edges
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 40)] + [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(40)]
    n_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    e_df = spark.createDataFrame(edges, "a string, b string")
    assert_same_rows(connected_components(n_df, e_df), _components_bruteforce(nodes, edges))


def test_alias_groups_close_over_case(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    rows = jobs.ticker_alias_groups(spark, base).collect()
    by = {r.ticker: r for r in rows}
    assert len(by) == len(rows)
    for r in rows:
        assert by[r.group_id].group_id == r.group_id
        assert r.group_id <= r.ticker


def test_selective_refresh_is_repeatable_and_ignores_unlisted(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    first = jobs.selective_refresh(spark, base)
    assert_same_rows(first, jobs.selective_refresh(spark, base))
    stale = jobs.stale_tickers(spark, base).select("ticker")
    fetched = first.where(F.col("source") == "fetched").select(F.regexp_extract("object_key", r"^statements/(.*)\.json$", 1).alias("ticker"))
    assert fetched.count() > 0
    assert fetched.join(stale, "ticker", "left_anti").count() == 0
    # documents off the worklist stay as they were stored
    kept = first.where(F.col("source") == "stored").select("object_key", "body", "modified_at")
    assert kept.exceptAll(tb.doc_store(spark, base)).count() == 0
