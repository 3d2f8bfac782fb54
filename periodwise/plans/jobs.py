"""Jobs over the staging tables: each takes a session and the folder holding the tables.

These wire the table readers to the operators.  They are lazy: each returns a
DataFrame, and Spark plans the whole chain at once, so column pruning and
filter pushdown reach the Parquet scans.  Jobs that must write (statement
tables, snapshots) live in ``periodwise.plans.statements`` and
``periodwise.plans.refresh``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from periodwise.functions.names import ticker_from_key
from periodwise.operators import availability as av
from periodwise.operators import documents as docs
from periodwise.operators import fetch_log as fl
from periodwise.operators import freshness as fr
from periodwise.operators import pages as pg
from periodwise.operators import trailing as ttm
from periodwise.operators import universe as un
from periodwise.operators import upsert as up
from periodwise.operators import versions as vs
from periodwise.operators.fetch import CachedResponseTransport, RequestJournal, fetch_with_retry
from periodwise.operators.graphs import stored
from periodwise.plans import statements as st
from periodwise.plans.document_store import read_documents
from periodwise.plans.refresh import Warehouse, load_cycle, replayed_requests
from periodwise.plans.scrape import append_to_history, scrape_to_snapshot
from periodwise.plans.staging import refresh_staging
from periodwise.session import store_dir, work_dir
from periodwise.sources import document_files as files
from periodwise.sources import tables as tb
from periodwise.sources.snapshots import PartStore

# The as-of instant of the daily scrape run and the quota month used by the registered daily jobs.
RUN_AS_OF = dt.datetime(2027, 1, 10, 0, 0, 0, tzinfo=dt.timezone.utc)
QUOTA_MONTH = "2027-01"


# --------------------------------------------------------------------------- availability


def availability_scan(spark: SparkSession, base: str) -> DataFrame:
    return av.availability_scan(tb.period_availability(spark, base))


def parse_month_labels(spark: SparkSession, base: str) -> DataFrame:
    return av.parse_month_labels(tb.period_availability(spark, base))


def latest_available_period(spark: SparkSession, base: str) -> DataFrame:
    return av.latest_available_period(tb.period_availability(spark, base))


def availability_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return av.availability_latest_snapshot(tb.period_availability(spark, base))


def availability_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return av.availability_duplicates(tb.period_availability(spark, base))


def period_first_seen(spark: SparkSession, base: str) -> DataFrame:
    return av.period_first_seen(tb.period_availability(spark, base))


def shares_outstanding_series(spark: SparkSession, base: str) -> DataFrame:
    return av.shares_outstanding_series(tb.period_availability(spark, base))


def approx_distinct_tickers_per_period(spark: SparkSession, base: str) -> DataFrame:
    return av.approx_distinct_tickers_per_period(tb.period_availability(spark, base))


# --------------------------------------------------------------------------- universe


def ticker_universe_scan(spark: SparkSession, base: str) -> DataFrame:
    return un.ticker_universe_scan(tb.ticker_list(spark, base))


def clean_ticker_universe(spark: SparkSession, base: str) -> DataFrame:
    return un.clean_ticker_universe(tb.ticker_list(spark, base))


def page_request_urls(spark: SparkSession, base: str) -> DataFrame:
    return un.page_request_urls(tb.ticker_list(spark, base))


def orphan_documents(spark: SparkSession, base: str) -> DataFrame:
    return un.orphan_documents(docs.document_scan(tb.doc_store(spark, base)), tb.ticker_list(spark, base))


# --------------------------------------------------------------------------- documents


def _parsed(spark: SparkSession, base: str) -> DataFrame:
    return docs.parse_documents(tb.doc_store(spark, base))


def document_scan(spark: SparkSession, base: str) -> DataFrame:
    return docs.document_scan(tb.doc_store(spark, base)).select("ticker", "valid", "has_quarterly", "modified_at")


def explode_periods(spark: SparkSession, base: str) -> DataFrame:
    return docs.explode_periods(_parsed(spark, base))


def parse_year_month_labels(spark: SparkSession, base: str) -> DataFrame:
    from periodwise.functions.periods import year_month_to_date

    labels = explode_periods(spark, base).where(F.col("fiscal_year").isNotNull()).select(
        F.col("fiscal_year").alias("label")
    ).distinct()
    return labels.select("label", year_month_to_date("label").alias("period"))


def statement_cells(spark: SparkSession, base: str) -> DataFrame:
    return docs.statement_cells(_parsed(spark, base))


def section_keys_all(spark: SparkSession, base: str) -> DataFrame:
    return docs.section_keys_all(_parsed(spark, base))


def section_keys_first(spark: SparkSession, base: str) -> DataFrame:
    return docs.section_keys_first(_parsed(spark, base))


def metric_name_collisions(spark: SparkSession, base: str) -> DataFrame:
    return docs.metric_name_collisions(_parsed(spark, base))


def bounded_text_violations(spark: SparkSession, base: str) -> DataFrame:
    return docs.bounded_text_violations(_parsed(spark, base))


def document_profile(spark: SparkSession, base: str) -> DataFrame:
    return docs.document_profile(tb.doc_store(spark, base))


def document_rejects(spark: SparkSession, base: str) -> DataFrame:
    return docs.document_rejects(tb.doc_store(spark, base))


def latest_loaded_period(spark: SparkSession, base: str) -> DataFrame:
    return docs.latest_loaded_period(_parsed(spark, base))


def statement_table(spark: SparkSession, base: str, frequency: str, section: str) -> DataFrame:
    return docs.flatten_section(_parsed(spark, base), frequency, section)


def annuals_balance_sheet(spark: SparkSession, base: str) -> DataFrame:
    return statement_table(spark, base, "annuals", "balance_sheet")


def annuals_cashflow_statement(spark: SparkSession, base: str) -> DataFrame:
    return statement_table(spark, base, "annuals", "cashflow_statement")


def annuals_income_statement(spark: SparkSession, base: str) -> DataFrame:
    return statement_table(spark, base, "annuals", "income_statement")


def annuals_per_share_data_array(spark: SparkSession, base: str) -> DataFrame:
    return statement_table(spark, base, "annuals", "per_share_data_array")


def annuals_valuation_and_quality(spark: SparkSession, base: str) -> DataFrame:
    return statement_table(spark, base, "annuals", "valuation_and_quality")


def annuals_valuation_ratios(spark: SparkSession, base: str) -> DataFrame:
    return statement_table(spark, base, "annuals", "valuation_ratios")


def quarterly_balance_sheet(spark: SparkSession, base: str) -> DataFrame:
    return statement_table(spark, base, "quarterly", "balance_sheet")


def quarterly_cashflow_statement(spark: SparkSession, base: str) -> DataFrame:
    return statement_table(spark, base, "quarterly", "cashflow_statement")


def quarterly_income_statement(spark: SparkSession, base: str) -> DataFrame:
    return statement_table(spark, base, "quarterly", "income_statement")


def quarterly_per_share_data_array(spark: SparkSession, base: str) -> DataFrame:
    return statement_table(spark, base, "quarterly", "per_share_data_array")


def quarterly_valuation_and_quality(spark: SparkSession, base: str) -> DataFrame:
    return statement_table(spark, base, "quarterly", "valuation_and_quality")


def quarterly_valuation_ratios(spark: SparkSession, base: str) -> DataFrame:
    return statement_table(spark, base, "quarterly", "valuation_ratios")


def approx_metric_quantiles(spark: SparkSession, base: str) -> DataFrame:
    from periodwise.operators.statement_stats import metric_quantiles

    return metric_quantiles(statement_cells(spark, base), "quarterly", "valuation_ratios", "PE Ratio")


# --------------------------------------------------------------------------- freshness


def stale_tickers(spark: SparkSession, base: str) -> DataFrame:
    return fr.worklist(tb.period_availability(spark, base), _parsed(spark, base))


def stale_tickers_first_run(spark: SparkSession, base: str) -> DataFrame:
    return fr.worklist(tb.period_availability(spark, base), None)


def stale_tickers_detail(spark: SparkSession, base: str) -> DataFrame:
    return fr.worklist_detail(tb.period_availability(spark, base), _parsed(spark, base))


def api_request_urls(spark: SparkSession, base: str) -> DataFrame:
    return fr.api_requests(stale_tickers(spark, base))


def quota_capped_worklist(spark: SparkSession, base: str, month: str = QUOTA_MONTH) -> DataFrame:
    remaining = fr.remaining_calls(tb.doc_fetches(spark, base), month)
    return fr.quota_capped(stale_tickers_detail(spark, base), remaining)


def stale_by_sector(spark: SparkSession, base: str) -> DataFrame:
    universe = un.trimmed_universe(tb.ticker_list(spark, base))
    return fr.stale_by_sector(universe, stale_tickers(spark, base))


# --------------------------------------------------------------------------- fetch log and upsert


def fetch_outcome_summary(spark: SparkSession, base: str) -> DataFrame:
    return fl.fetch_outcome_summary(tb.doc_fetches(spark, base))


def monthly_quota_usage(spark: SparkSession, base: str) -> DataFrame:
    return fl.monthly_quota_usage(tb.doc_fetches(spark, base))


def retry_failed_fetches(spark: SparkSession, base: str) -> DataFrame:
    return fl.retry_failed_fetches(tb.doc_fetches(spark, base), stale_tickers(spark, base))


def document_object_keys(spark: SparkSession, base: str) -> DataFrame:
    return fl.document_object_keys(tb.doc_fetches(spark, base))


def document_upsert(spark: SparkSession, base: str) -> DataFrame:
    return up.document_upsert(tb.doc_store(spark, base), tb.doc_fetches(spark, base))


def statement_changes(spark: SparkSession, base: str) -> DataFrame:
    store = tb.doc_store(spark, base)
    return up.statement_changes(store, up.document_upsert(store, tb.doc_fetches(spark, base)))


def preliminary_finalized(spark: SparkSession, base: str) -> DataFrame:
    store = tb.doc_store(spark, base)
    return up.preliminary_finalized(store, up.document_upsert(store, tb.doc_fetches(spark, base)))


# --------------------------------------------------------------------------- pages


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return pg.with_tables(tb.ticker_pages(spark, base))


def markup_repair(spark: SparkSession, base: str) -> DataFrame:
    return pg.markup_repair(tb.ticker_pages(spark, base))


def html_table_cells(spark: SparkSession, base: str) -> DataFrame:
    return pg.html_table_cells(_pages(spark, base))


def period_value_pairs(spark: SparkSession, base: str) -> DataFrame:
    return pg.period_value_pairs(_pages(spark, base))


def last_five_periods(spark: SparkSession, base: str) -> DataFrame:
    return pg.period_value_pairs(_pages(spark, base), last=pg.LAST_PERIODS)


def scrape_recent_periods_annual(spark: SparkSession, base: str) -> DataFrame:
    return pg.recent_periods(_pages(spark, base), RUN_AS_OF, table_no=pg.ANNUAL_TABLE)


def rejected_pages(spark: SparkSession, base: str) -> DataFrame:
    return pg.rejected_pages(_pages(spark, base))


# --------------------------------------------------------------------------- cross-stage report


def coverage_report(spark: SparkSession, base: str) -> DataFrame:
    ticker_list = tb.ticker_list(spark, base)
    pages = _pages(spark, base)
    store = tb.doc_store(spark, base)
    scanned = docs.document_scan(store)
    parsed = docs.only_valid(scanned, "ticker", "object_key")
    quarterly = docs.frequency_blocks(parsed, ("quarterly",)).select(
        "ticker", F.coalesce(F.col("n"), F.lit(0)).alias("rows")
    )
    stale = fr.worklist(tb.period_availability(spark, base), parsed)
    return un.coverage_report(
        ticker_list,
        tb.ticker_pages(spark, base).select("ticker"),
        pages.where(pg.usable()).select("ticker"),
        tb.period_availability(spark, base),
        scanned,
        quarterly,
        stale,
    )


def next_period_availability_forecast(spark: SparkSession, base: str) -> DataFrame:
    from periodwise.operators.statement_stats import next_period_forecast

    return next_period_forecast(av.period_first_seen(tb.period_availability(spark, base)))


# --------------------------------------------------------------------------- jobs that write


def scrape_recent_periods(spark: SparkSession, base: str) -> DataFrame:
    """Pages to today's availability snapshot (headed CSV, replacing the previous one), read back."""
    return scrape_to_snapshot(spark, tb.ticker_pages(spark, base), store_dir(spark, "availability_snapshot"), RUN_AS_OF)


def availability_snapshot_write(spark: SparkSession, base: str) -> DataFrame:
    """The stored snapshot as read back: equal to the scrape rows as a multiset."""
    return scrape_recent_periods(spark, base)


def append_availability_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return append_to_history(tb.period_availability(spark, base), scrape_recent_periods(spark, base))


def compact_availability_history(spark: SparkSession, base: str) -> DataFrame:
    """The stored history after its rows that repeat earlier and later scrapes are dropped."""
    history = PartStore(spark, work_dir(spark, "availability_history"))
    history.add("loaded", tb.period_availability(spark, base))
    history.replace("compacted", av.compact_history(history.read()))
    return history.read()


def build_statements(spark: SparkSession, base: str) -> DataFrame:
    """Write all twelve statement tables in place of the previous build; one report row per table."""
    return st.build_report(spark, st.build_statements(spark, tb.doc_store(spark, base), store_dir(spark, "statements")))


def incremental_statement_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Bring built statement tables up to date for fetched documents; the figures of the changed tickers, as stored."""
    root = work_dir(spark, "statements")
    store = tb.doc_store(spark, base)
    st.build_statements(spark, store, root)
    fetches = tb.doc_fetches(spark, base)
    changed = stored(up.fetched_documents(fetches, up.winning_fetches(store, fetches)), "changed_documents")
    st.update_statements(spark, changed, root)
    return st.read_cells(spark, root, changed)


def _loaded_warehouse(spark: SparkSession, base: str, name: str) -> Warehouse:
    warehouse = Warehouse(spark, work_dir(spark, name))
    warehouse.load(tb.period_availability(spark, base), tb.doc_store(spark, base))
    return warehouse


def selective_refresh(spark: SparkSession, base: str) -> DataFrame:
    """One load cycle with the logged API answers standing in for the vendor; returns the new document store."""
    warehouse = _loaded_warehouse(spark, base, "refresh")
    load_cycle(warehouse, work_dir(spark, "refresh_run"), replayed_requests(tb.doc_fetches(spark, base)), CachedResponseTransport())
    return read_documents(warehouse.documents)


def daily_load_cycle(spark: SparkSession, base: str) -> DataFrame:
    """A whole daily run, from the scraped pages to the statement tables; what it achieved for each stale ticker."""
    warehouse = _loaded_warehouse(spark, base, "daily")
    return load_cycle(
        warehouse,
        work_dir(spark, "daily_run"),
        replayed_requests(tb.doc_fetches(spark, base)),
        CachedResponseTransport(),
        scraped=scrape_recent_periods(spark, base),
    )


def ticker_alias_groups(spark: SparkSession, base: str) -> DataFrame:
    from periodwise.functions.periods import trim_blanks
    from periodwise.operators.aliases import ticker_alias_groups as groups

    scanned = docs.document_scan(tb.doc_store(spark, base))
    sources = [
        tb.ticker_list(spark, base).select("ticker"),
        tb.period_availability(spark, base).select("ticker"),
        tb.doc_fetches(spark, base).select("ticker"),
        scanned.select("ticker"),
    ]
    nodes = sources[0]
    for s in sources[1:]:
        nodes = nodes.unionByName(s)
    nodes = nodes.select(trim_blanks(F.col("ticker")).alias("ticker")).where(
        F.col("ticker").isNotNull() & (F.col("ticker") != "")
    )
    symbol = trim_blanks(F.try_variant_get(F.col("doc"), "$.company.symbol", "string"))
    is_text = F.schema_of_variant(F.try_variant_get(F.col("doc"), "$.company.symbol", "variant")) == "STRING"
    edges = docs.only_valid(scanned, "ticker").select(
        trim_blanks(F.col("ticker")).alias("ticker"), F.when(is_text, symbol).alias("symbol")
    )
    edges = edges.where(F.col("symbol").isNotNull() & (F.col("symbol") != "") & (F.col("ticker") != ""))
    return groups(nodes, edges)


def fetch_documents(spark: SparkSession, base: str) -> DataFrame:
    """One journalled request per worklisted ticker, answered from its latest logged response."""
    worklist = stored(stale_tickers(spark, base), "worklist")
    requests = replayed_requests(tb.doc_fetches(spark, base), prefer_success=False)(worklist)
    log = RequestJournal(spark, work_dir(spark, "document_requests")).run(requests, CachedResponseTransport())
    return log.select("ticker", "http_status", "body", "error", F.coalesce(fl.is_success(), F.lit(False)).alias("ok"))


def fetch_pages_with_retry(spark: SparkSession, base: str, attempts: int = 10) -> DataFrame:
    """Page requests for every listed ticker with retries, attempt k answered by the URL's k-th stored response.

    The ticker list is read as the headed CSV file it is uploaded as.  The responses are stored for the scrape and
    returned as read back.
    """
    uploaded = work_dir(spark, "ticker_list")
    un.write_ticker_csv(tb.ticker_list(spark, base), uploaded)
    tickers = un.read_ticker_csv(spark, uploaded).where("ticker IS NOT NULL").distinct()

    # no more responses per URL than attempts: Spark drops the rest before the shuffle
    order = Window.partitionBy("url").orderBy("fetched_at", "http_status", "html")
    first = tb.ticker_pages(spark, base).withColumn("attempt", F.row_number().over(order)).where(F.col("attempt") <= attempts)
    answer = F.struct("attempt", "http_status", F.col("html").alias("body"), F.lit(None).cast("string").alias("error"))
    answers = first.groupBy("url").agg(F.array_sort(F.collect_list(answer)).alias("cached_answers"))
    requests = un.page_request_urls(tickers).join(answers, "url", "left").select("ticker", "url", "cached_answers")

    log = fetch_with_retry(requests, CachedResponseTransport(), attempts=attempts, retry_delay=0.0, pause=0.0)
    ok = (F.col("http_status") == 200) & F.col("body").isNotNull()
    return stored(
        log.select("ticker", "url", "attempts", "http_status", F.col("body").alias("html"), F.coalesce(ok, F.lit(False)).alias("ok")),
        "page_responses",
    )


# --------------------------------------------------------------------------- documents as files


def _document_files(spark: SparkSession, base: str) -> tuple[str, DataFrame]:
    """A folder with a file for each stored document, and the fetched documents that are to replace some of them."""
    folder = work_dir(spark, "document_files")
    store, fetches = tb.doc_store(spark, base), tb.doc_fetches(spark, base)
    files.write_documents(store.select(ticker_from_key(F.col("object_key")).alias("ticker"), "body"), folder)
    newer = up.fetched_documents(fetches, up.winning_fetches(store, fetches))
    return folder, newer.select(ticker_from_key(F.col("object_key")).alias("ticker"), "body")


def document_files_load(spark: SparkSession, base: str) -> DataFrame:
    """All document files of a folder, after fetched documents have replaced some."""
    folder, newer = _document_files(spark, base)
    files.write_documents(newer, folder)
    return files.read_documents(files.list_documents(spark, folder), folder).select("ticker", "body")


def staging_refresh(spark: SparkSession, base: str) -> DataFrame:
    """What changed in a folder of document files since the last look, and each ticker's latest loaded quarter."""
    folder, newer = _document_files(spark, base)
    state = work_dir(spark, "files_seen")
    refresh_staging(spark, folder, state)
    files.write_documents(newer, folder)
    return refresh_staging(spark, folder, state)


# --------------------------------------------------------------------------- figures over time


def statement_history(spark: SparkSession, base: str) -> DataFrame:
    """Every statement figure with the time span in which it was the current one."""
    return vs.statement_history(vs.version_blocks(tb.doc_store(spark, base), tb.doc_fetches(spark, base)))


def trailing_twelve_months(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, income and cash flow over the last four quarters, per ticker and quarter."""
    return ttm.trailing_twelve_months(docs.document_blocks(tb.doc_store(spark, base)))
