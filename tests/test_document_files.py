"""Documents as one file per ticker: names and contents survive, and only changed files are read again."""

import os

from periodwise.plans import jobs, staging
from periodwise.sources import document_files as files
from tests import bruteforce as bf
from tests.compare import assert_same_rows


def test_odd_names_and_contents_survive(spark, tmp_path):
    folder = f"file:{tmp_path}/docs"
    # made-up tickers and contents
    rows = [(t, f"body of {t}\r\nline two\n") for t in ["NA", "0712", "Q X", "a%20b", "a+b", "_hidden", ".dot", "A.B", "x/y", "~41", "é漢", "abc", "ABC", "x.json"]]
    rows += [("EMPTY", ""), ("BROKEN", '{"a": ')]
    files.write_documents(spark.createDataFrame([*rows, (None, "x"), ("GONE", None)], "ticker string, body string"), folder)
    assert_same_rows(files.read_documents(files.list_documents(spark, folder), folder).select("ticker", "body"), rows)
    assert len(os.listdir(tmp_path / "docs")) == len(rows)


def test_only_changed_files_are_read_again(spark, tmp_path, monkeypatch):
    folder, state = str(tmp_path / "docs"), str(tmp_path / "state")
    read = []
    real = files.read_documents

    def noting(listed, folder):
        read.append(sorted(r.ticker for r in listed.collect()))
        return real(listed, folder)

    monkeypatch.setattr(staging, "read_documents", noting)
    quarterly = '{"financials": {"quarterly": {"Fiscal Year": ["2025-12", "%s"], "Preliminary": [0, 0]}}}'
    put = lambda *rows: files.write_documents(spark.createDataFrame(rows, "ticker string, body string"), folder)
    run = lambda: {r.ticker: (r.change, r.latest_loaded and str(r.latest_loaded)[:7]) for r in staging.refresh_staging(spark, folder, state).collect()}
    assert run() == {}
    put(("A", quarterly % "2026-03"), ("B", quarterly % "2025-09"), ("C", "{}"))
    assert run() == {"A": ("new", "2026-03"), "B": ("new", "2025-12"), "C": ("new", None)}
    put(("A", "broken"), ("B", quarterly % "2025-09"), ("D", quarterly % "1999-01"))
    assert run() == {"A": ("replaced", None), "B": ("replaced", "2025-12"), "C": ("unchanged", None), "D": ("new", "2025-12")}
    assert run() == {"A": ("unchanged", None), "B": ("unchanged", "2025-12"), "C": ("unchanged", None), "D": ("unchanged", "2025-12")}
    assert read == [[], ["A", "B", "C"], ["A", "B", "D"], []]


def test_jobs_match_plain_python(spark, data_dir):
    for sub in ("sf0.01", "odd"):
        base = os.path.join(data_dir, sub)
        if os.path.isdir(base):
            merged = [(bf.doc_ticker(key), body, source) for key, body, _, source, _ in bf.document_upsert(base)]
            assert_same_rows(jobs.document_files_load(spark, base), [(t, body) for t, body, _ in merged if t is not None])
            old = {bf.doc_ticker(r["object_key"]) for r in bf.rows(base, "doc_store")}
            expected = []
            for ticker, body, source in merged:
                doc = bf.parse_doc(body)[0]
                dates = [bf.year_month(fy) for _, fy, _ in bf.periods(doc, "quarterly")] if doc is not None else []
                change = "unchanged" if source == "stored" else "replaced" if ticker in old else "new"
                expected.append((ticker, change, max([d for d in dates if d], default=None)))
            assert_same_rows(jobs.staging_refresh(spark, base), [r for r in expected if r[0] is not None])
