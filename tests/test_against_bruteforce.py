"""Spark jobs against plain-Python versions on the small and the odd tables."""

import os

import pytest

from periodwise.plans import jobs
from tests import bruteforce as bf
from tests.compare import assert_same_rows

CASES = {
    "explode_periods": (jobs.explode_periods, bf.explode_periods),
    "statement_cells": (jobs.statement_cells, bf.statement_cells),
    "section_keys_all": (jobs.section_keys_all, bf.section_keys_all),
    "latest_available_period": (jobs.latest_available_period, lambda b: list(bf.latest_available(b).items())),
    "latest_loaded_period": (jobs.latest_loaded_period, lambda b: list(bf.latest_loaded(b).items())),
    "stale_tickers_detail": (jobs.stale_tickers_detail, bf.stale_detail),
    "stale_tickers": (jobs.stale_tickers, lambda b: [(r[0],) for r in bf.stale_detail(b)]),
    "document_upsert": (jobs.document_upsert, bf.document_upsert),
    "fetch_outcome_summary": (jobs.fetch_outcome_summary, bf.fetch_outcome_summary),
    "availability_latest_snapshot": (jobs.availability_latest_snapshot, bf.availability_latest_snapshot),
    "shares_outstanding_series": (jobs.shares_outstanding_series, bf.shares_outstanding_series),
    "period_first_seen": (jobs.period_first_seen, bf.period_first_seen),
    "document_rejects": (jobs.document_rejects, bf.document_rejects),
    "clean_ticker_universe": (jobs.clean_ticker_universe, bf.clean_ticker_universe),
    "document_scan": (jobs.document_scan, bf.document_scan),
    "document_profile": (jobs.document_profile, bf.document_profile),
    "section_keys_first": (jobs.section_keys_first, bf.section_keys_first),
    "bounded_text_violations": (jobs.bounded_text_violations, bf.bounded_text_violations),
    "monthly_quota_usage": (jobs.monthly_quota_usage, bf.monthly_quota_usage),
    "availability_duplicates": (jobs.availability_duplicates, bf.availability_duplicates),
    "parse_month_labels": (jobs.parse_month_labels, bf.parse_month_labels),
    "orphan_documents": (jobs.orphan_documents, bf.orphan_documents),
    "retry_failed_fetches": (jobs.retry_failed_fetches, bf.retry_failed_fetches),
    "statement_changes": (jobs.statement_changes, bf.statement_changes),
    "availability_scan": (jobs.availability_scan, bf.availability_scan),
    "ticker_alias_groups": (jobs.ticker_alias_groups, bf.ticker_alias_groups),
    "parse_year_month_labels": (jobs.parse_year_month_labels, bf.parse_year_month_labels),
    "api_request_urls": (jobs.api_request_urls, bf.api_request_urls),
    "quota_capped_worklist": (jobs.quota_capped_worklist, bf.quota_capped_worklist),
    "stale_by_sector": (jobs.stale_by_sector, bf.stale_by_sector),
    "preliminary_finalized": (jobs.preliminary_finalized, bf.preliminary_finalized),
}


def datasets(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_bruteforce(spark, data_dir, name):
    job, ref = CASES[name]
    for base in datasets(data_dir):
        assert_same_rows(job(spark, base), ref(base))


@pytest.mark.parametrize("section", bf.SECTIONS)
@pytest.mark.parametrize("frequency", bf.FREQS)
def test_wide_table_matches_bruteforce(spark, data_dir, frequency, section):
    for base in datasets(data_dir):
        df = getattr(jobs, f"{frequency}_{section}")(spark, base)
        names, expected = bf.flatten_section(base, frequency, section)
        assert df.columns == ["ticker", "Fiscal Year", "Preliminary", *names]
        assert_same_rows(df, expected)
