"""Jobs against DuckDB SQL stating the same results, run over the same Parquet tables."""

import os

import duckdb
import pytest

from periodwise.operators import availability as av
from periodwise.operators import fetch_log as fl
from periodwise.operators import universe as un
from periodwise.plans import jobs
from tests.compare import assert_same_rows

CASES = {
    "latest_available_period": (jobs.latest_available_period, av.LATEST_AVAILABLE_PERIOD_SQL),
    "parse_month_labels": (jobs.parse_month_labels, av.PARSE_MONTH_LABELS_SQL),
    "availability_duplicates": (jobs.availability_duplicates, av.AVAILABILITY_DUPLICATES_SQL),
    "compact_availability_history": (jobs.compact_availability_history, av.COMPACT_HISTORY_SQL),
    "monthly_quota_usage": (jobs.monthly_quota_usage, fl.MONTHLY_QUOTA_USAGE_SQL),
    "fetch_outcome_summary": (jobs.fetch_outcome_summary, fl.FETCH_OUTCOME_SUMMARY_SQL),
    "document_object_keys": (jobs.document_object_keys, fl.DOCUMENT_OBJECT_KEYS_SQL),
    "ticker_universe_scan": (jobs.ticker_universe_scan, un.TICKER_UNIVERSE_SCAN_SQL),
    "page_request_urls": (jobs.page_request_urls, un.PAGE_REQUEST_URLS_SQL),
    "clean_ticker_universe": (jobs.clean_ticker_universe, un.CLEAN_TICKER_UNIVERSE_SQL),
}


def run_sql(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("ticker_list", "ticker_pages", "period_availability", "doc_store", "doc_fetches"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return [tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r) for r in rows]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, data_dir, name):
    job, sql = CASES[name]
    for sub in ("sf0.01", "odd"):
        base = os.path.join(data_dir, sub)
        if os.path.isdir(base):
            assert_same_rows(job(spark, base), run_sql(base, sql))
