"""The daily load cycle: paid calls are counted over stops and restarts, stored tables equal a full build.

Tickers, documents and answers below are made up for the tests.
"""

import contextlib
import datetime as dt
import json
import os
from dataclasses import dataclass

import pytest

from periodwise.operators import fetch, upsert
from periodwise.operators.documents import STATEMENT_TABLES, parse_documents, statement_cells
from periodwise.operators.fetch import RequestJournal
from periodwise.plans import jobs, refresh, statements
from periodwise.plans.document_store import read_documents
from periodwise.sources import tables as tb
from tests import bruteforce as bf
from tests.compare import assert_same_rows

T0 = dt.datetime(2026, 1, 1)


def document(*periods, metric="Revenue"):
    block = {"Fiscal Year": list(periods), "Preliminary": [0] * len(periods), "income_statement": {metric: [1] * len(periods)}}
    return json.dumps({"financials": {"annuals": block, "quarterly": block}})


@dataclass
class CountingVendor:
    """Answers every ticker with a newer document and notes each call in a file."""

    calls: str
    fails: bool = False

    def __call__(self, request):
        with open(self.calls, "a") as log:
            log.write(request["ticker"] + "\n")
        if self.fails:
            raise OSError("made-up outage")
        return 200, document("2025-12", "2026-03"), None

    def made(self):
        return sorted(open(self.calls).read().split()) if os.path.exists(self.calls) else []


@pytest.fixture
def warehouse(spark, tmp_path):
    availability = [("A", "Mar26"), ("B", "Mar26"), ("C", "Dec25"), ("D", "Mar26")]
    stored = {"A": document("2025-12"), "B": document("2025-12"), "C": document("2025-12")}
    found = refresh.Warehouse(spark, str(tmp_path / "warehouse"))
    found.load(
        spark.createDataFrame([(t, label, "1", T0) for t, label in availability], "ticker string, period_label string, shares_outstanding_eop string, load_date timestamp"),
        spark.createDataFrame([(f"statements/{t}.json", body, T0) for t, body in stored.items()], "object_key string, body string, modified_at timestamp"),
    )
    return found


def test_only_stale_tickers_are_called_and_tables_follow(warehouse, tmp_path):
    vendor = CountingVendor(str(tmp_path / "calls"))
    run = lambda name: refresh.load_cycle(warehouse, str(tmp_path / name), refresh.live_requests, vendor)
    march, december = dt.date(2026, 3, 1), dt.date(2025, 12, 1)
    expected = [("A", march, december, march, True, False), ("B", march, december, march, True, False), ("D", march, None, march, True, False)]
    assert_same_rows(run("monday"), expected)
    # the same run again, and the next day's run, call nobody
    assert_same_rows(run("monday"), expected)
    assert_same_rows(run("tuesday"), [])
    assert vendor.made() == ["A", "B", "D"]
    table = statements.read_statement_table(warehouse.spark, warehouse.statements, "quarterly_income_statement")
    assert {(r.ticker, r["Fiscal Year"]) for r in table.collect()} == {(t, p) for t in "ABD" for p in ("2025-12", "2026-03")} | {("C", "2025-12")}


class Stopper:
    """Makes the n-th stored step fail once, as if the run had been stopped there."""

    def __init__(self, n):
        self.left = n
        self.real = fetch.written_once

    def __call__(self, *args):
        self.left -= 1
        if self.left == 0:
            raise InterruptedError("made-up stop")
        return self.real(*args)


@pytest.mark.parametrize("stop_before", range(1, 6))
def test_a_stop_between_steps_repeats_no_call(spark, tmp_path, monkeypatch, stop_before):
    vendor = CountingVendor(str(tmp_path / "calls"))
    requests = spark.createDataFrame([(i, t) for i, t in enumerate("ABDE")], "request_id bigint, ticker string")
    run = lambda: RequestJournal(spark, str(tmp_path / "journal"), batch_size=2).run(requests, vendor).collect()
    monkeypatch.setattr(fetch, "written_once", Stopper(stop_before))
    with contextlib.suppress(InterruptedError):
        run()
    rows = run()
    made = vendor.made()
    assert len(made) == len(set(made))
    assert {r.ticker: r.error for r in rows} == {t: None if t in made else fetch.IN_DOUBT for t in "ABDE"}
    assert_same_rows(run(), rows)
    assert vendor.made() == made


@pytest.mark.parametrize("stop_before", [1, 2])
def test_a_stopped_cycle_is_taken_up(warehouse, tmp_path, monkeypatch, stop_before):
    vendor = CountingVendor(str(tmp_path / "calls"))
    run = lambda: refresh.load_cycle(warehouse, str(tmp_path / "run"), refresh.live_requests, vendor).collect()
    monkeypatch.setattr(refresh, "written_once", Stopper(stop_before))
    with pytest.raises(InterruptedError):
        run()
    assert {(r.ticker, r.replaced) for r in run()} == {(t, True) for t in "ABD"}
    assert vendor.made() == ["A", "B", "D"]


def test_calls_without_a_stored_answer_are_not_repeated(spark, tmp_path):
    vendor = CountingVendor(str(tmp_path / "calls"))
    requests = spark.createDataFrame([(1, "A"), (2, "B")], "request_id bigint, ticker string")
    journal = RequestJournal(spark, str(tmp_path / "journal"))
    real, journal._answers = journal._answers, lambda batch: 1 / 0  # stops after planning, before any batch
    with pytest.raises(ZeroDivisionError):
        journal.run(requests, vendor)
    journal._answers = real
    # the batch was announced, then the run stopped: nobody knows whether it called
    fetch.written_once(spark, f"{journal.root}/intended/000000", lambda: requests)
    rows = journal.run(requests, vendor).collect()
    assert vendor.made() == [] and {(r.ticker, r.http_status, r.error) for r in rows} == {("A", None, fetch.IN_DOUBT), ("B", None, fetch.IN_DOUBT)}


@dataclass
class StoppedVendor(CountingVendor):
    """Breaks the whole run, not only the call, when a certain ticker is asked for."""

    stops_at: str = ""

    def __call__(self, request):
        answer = super().__call__(request)
        if request["ticker"] == self.stops_at:
            raise SystemExit("made-up stop")
        return answer


def test_many_batches_take_few_jobs_and_a_stop_loses_one_batch(spark, tmp_path):
    requests = spark.range(60).selectExpr("id AS request_id", "concat('T', id) AS ticker")
    run = lambda vendor: RequestJournal(spark, str(tmp_path / "journal"), batch_size=2).run(requests, vendor).collect()
    calls = str(tmp_path / "calls")
    with pytest.raises(Exception, match="made-up stop|Python worker"):
        run(StoppedVendor(calls, stops_at="T30"))
    spark.sparkContext.setJobGroup("journal", "requests in 30 batches of two")
    rows = run(CountingVendor(calls))
    jobs_run = spark.sparkContext.statusTracker().getJobIdsForGroup("journal")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    made = CountingVendor(calls).made()
    assert len(made) == len(set(made)) and len(rows) == 60
    # the two tasks had a request or so each on the way
    assert 1 <= sum(r.error == fetch.IN_DOUBT for r in rows) <= 8
    assert len(jobs_run) < 30


def test_failed_answers_replace_nothing(warehouse, tmp_path):
    vendor = CountingVendor(str(tmp_path / "calls"), fails=True)
    before = read_documents(warehouse.documents).collect()
    rows = refresh.load_cycle(warehouse, str(tmp_path / "run"), refresh.live_requests, vendor).collect()
    assert {(r.ticker, r.replaced, r.still_stale) for r in rows} == {(t, False, True) for t in "ABD"}
    assert_same_rows(read_documents(warehouse.documents), before)


def parquet_files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_updated_tables_equal_a_full_build(spark, data_dir, tmp_path):
    for sub in ("odd" if os.path.isdir(os.path.join(data_dir, "odd")) else "sf0.01",):
        base = os.path.join(data_dir, sub)
        store, fetches = tb.doc_store(spark, base), tb.doc_fetches(spark, base)
        updated, full = str(tmp_path / sub / "updated"), str(tmp_path / sub / "full")
        statements.build_statements(spark, store, updated)
        changed = upsert.fetched_documents(fetches, upsert.winning_fetches(store, fetches)).cache()
        builds = statements.update_statements(spark, changed, updated)
        assert builds == statements.build_statements(spark, upsert.document_upsert(store, fetches), full)
        for name in [*STATEMENT_TABLES, statements.LOADED, statements.REJECTS, statements.VIOLATIONS]:
            a, b = (statements.read_statement_table(spark, root, name) for root in (updated, full))
            assert a.columns == b.columns and a.count() == b.count()
            assert a.exceptAll(b).count() == 0, name
        # one more document touches one bucket and adds a column; all other files stay
        before = parquet_files(f"{updated}/tables")
        one = spark.createDataFrame([("statements/NEW.json", document("2026-03", metric="Brand New"))], "object_key string, body string")
        statements.update_statements(spark, one, updated)
        added = parquet_files(f"{updated}/tables") - before
        assert before <= parquet_files(f"{updated}/tables")
        assert len({f.rpartition("bucket=")[2].partition("/")[0] for f in added}) == 1
        table = statements.read_statement_table(spark, updated, "annuals_income_statement")
        assert "Brand New" in table.columns and table.where("`Brand New` = '1'").count() == 1


def test_cycle_matches_plain_python(spark, data_dir):
    for sub in ("sf0.01", "odd"):
        base = os.path.join(data_dir, sub)
        if os.path.isdir(base):
            assert_same_rows(jobs.fetch_documents(spark, base), bf.fetch_documents(base))
            assert_same_rows(jobs.fetch_pages_with_retry(spark, base), bf.fetch_pages_with_retry(base))
            assert_same_rows(jobs.compact_availability_history(spark, base), bf.compact_availability_history(base))
            scraped = [tuple(r) for r in jobs.scrape_recent_periods(spark, base).collect()]
            assert_same_rows(jobs.daily_load_cycle(spark, base), bf.daily_load_cycle(base, scraped))


def test_incremental_rebuild_gives_the_changed_figures(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    merged = jobs.document_upsert(spark, base).where("source = 'fetched'")
    assert_same_rows(jobs.incremental_statement_rebuild(spark, base), statement_cells(parse_documents(merged)))
