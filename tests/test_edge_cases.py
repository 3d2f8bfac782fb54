"""Hand-made inputs for the rules that the tables exercise only partly.

All tickers, labels, values and page markup below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from periodwise.operators import documents as docs
from periodwise.operators import upsert as up
from periodwise.operators.availability import latest_available_period
from tests.compare import assert_same_rows

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def store(spark, docs_by_ticker):
    rows = [(f"statements/{t}.json", body if isinstance(body, str) else json.dumps(body), T0) for t, body in docs_by_ticker.items()]
    return spark.createDataFrame(rows, "object_key string, body string, modified_at timestamp")


def quarterly(fy=None, pre=None, income=None):
    q = {}
    if fy is not None:
        q["Fiscal Year"] = fy
    if pre is not None:
        q["Preliminary"] = pre
    if income is not None:
        q["income_statement"] = income
    return {"financials": {"quarterly": q}}


RAGGED = {
    "AAA": quarterly(["2023-09", "2023-12", "2024-03"], [0, 0, 1], {"Revenue": ["10", "11", "12"], "EPS (Diluted)": ["1.50", None, "N/A"]}),
    "BBB": quarterly(["2023-09", "2023-12", "2024-03"], [0, 0], {"Revenue": ["20"], "EPS (Diluted)": ["2", "3", "4", "5"], "Extra": ["7", "8"]}),
    "CCC": quarterly(["2024-03"], None, {"Revenue": ["30"]}),
    "DDD": quarterly(["2023-12"], [0], {"Revenue": 5}),
    "EEE": quarterly([], [], {}),
    "FFF": {"error": "quota"},
}


def test_flatten_first_document_keys(spark):
    parsed = docs.parse_documents(store(spark, RAGGED))
    df = docs.flatten_section(parsed, "quarterly", "income_statement", discover="first")
    assert df.columns == ["ticker", "Fiscal Year", "Preliminary", "EPS (Diluted)", "Revenue"]
    assert_same_rows(
        df,
        [
            ("AAA", "2023-09", 0, "1.50", "10"),
            ("AAA", "2023-12", 0, None, "11"),
            ("AAA", "2024-03", 1, "N/A", "12"),
            ("BBB", "2023-09", 0, "2", "20"),
            ("BBB", "2023-12", 0, "3", None),
            ("DDD", "2023-12", 0, None, None),
        ],
    )


def test_flatten_all_keys_adds_extra(spark):
    parsed = docs.parse_documents(store(spark, RAGGED))
    df = docs.flatten_section(parsed, "quarterly", "income_statement")
    assert df.columns[-1] == "Revenue" and "Extra" in df.columns
    extra = {(r.ticker, r["Fiscal Year"]): r.Extra for r in df.collect()}
    assert extra[("BBB", "2023-09")] == "7" and extra[("BBB", "2023-12")] == "8" and extra[("AAA", "2023-09")] is None


def test_flatten_plan_has_no_join_or_exchange(spark):
    parsed = docs.parse_documents(store(spark, RAGGED))
    df = docs.flatten_section(parsed, "quarterly", "income_statement", keys=["Revenue", "EPS (Diluted)"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_column_collisions_are_refused(spark):
    d = {"X": quarterly(["2024-03"], [0], {"EBIT": ["1"], "Ebit": ["2"], "fiscal year": ["3"]})}
    parsed = docs.parse_documents(store(spark, d))
    with pytest.raises(docs.ColumnCollisionError):
        docs.flatten_section(parsed, "quarterly", "income_statement")
    got = {(r.name_a, r.name_b) for r in docs.metric_name_collisions(parsed).collect()}
    assert got == {("EBIT", "Ebit"), ("fiscal year", "Fiscal Year")}


def test_number_rendering_and_flags(spark):
    body = '{"financials": {"quarterly": {"Fiscal Year": ["2024-03", "2024-06", "2024-09", "2024-12"], "Preliminary": [1, 1.0, "1", true], "income_statement": {"R": [1.50, 1.00, 7, 1e3]}}}}'
    parsed = docs.parse_documents(store(spark, {"N": body}))
    cells = {(r.position): (r.preliminary, r.value) for r in docs.statement_cells(parsed).collect()}
    assert cells == {0: (1, "1.5"), 1: (None, "1.0"), 2: (None, "7"), 3: (None, "1000.0")}


def test_document_rejects_reasons(spark):
    bodies = {
        "OK": quarterly(["2024-03"], [0], {"R": ["1"]}),
        "EMPTY": "   ",
        "BROKEN": '{"financials": {"quarterly": ',
        "ARRAY": "[1, 2]",
        "REPEAT": '{"a": 1, "b": {"c": 1, "c": 2}}',
        "ERR": '{"error": "quota exceeded"}',
        "NOPER": quarterly(["2024-03"], None, {"R": ["1"]}),
    }
    df = store(spark, bodies).unionByName(spark.createDataFrame([("other/X.txt", "{}", T0)], "object_key string, body string, modified_at timestamp"))
    got = {r.object_key: r.reason for r in docs.document_rejects(df).collect()}
    assert got == {
        "statements/EMPTY.json": "empty",
        "statements/BROKEN.json": "unparsable",
        "statements/ARRAY.json": "unparsable",
        "statements/REPEAT.json": "repeated_key",
        "statements/ERR.json": "error_document",
        "statements/NOPER.json": "no_periods",
        "other/X.txt": "bad_key",
    }


STALENESS = [
    # available labels, loaded labels (None: no document), selected
    (["Dec23", "Mar24"], ["2023-12"], True),
    (["Mar24"], ["2024-03"], False),
    (["Dec23"], ["2024-03"], False),
    (["Mar24"], None, True),
    (["Sep23", "Mar24"], ["2023-12"], True),
    ([None], ["2024-03"], False),
    ([None], None, True),
    (["Dec99", "Mar00"], ["2000-03"], False),
    (["Period", "Mar24"], ["2024-03"], False),
    (["Mar24"], ["n/a"], True),
]


PAGE = """<html><body><div class="scroll-x"><table>
  <tr><td>Period</td><td>Dec22</td><td>Dec23</td></tr>
  <tr><td>Shares</td><td>90</td><td>104</td></tr>
</table></div>
<div class="scroll-x"><table>
  <thead><tr><th colspan="7">Quarterly</th></tr></thead>
  <tr><td>Period</td><td>Dec22</td><td>Mar23</td><td>Jun23</td><td>Sep23</td><td>Dec23</td><td>Mar24</td></tr>
  <tr><td>Shares</td><td>90</td><td>101</td><td>102</td><td>103</td><td>104</td><td>105</td></tr>
</table></div></body></html>"""
ANNUAL_ONLY = PAGE[: PAGE.index('<div class="scroll-x"><table>\n  <thead>')]
THREE_ROWS = PAGE.replace("</tr>\n</table></div></body>", "</tr><tr><td>x</td></tr>\n</table></div></body>")


def pages_df(spark, rows):
    data = [(t, f"u/{t}", T0, status, html) for t, status, html in rows]
    return spark.createDataFrame(data, "ticker string, url string, fetched_at timestamp, http_status int, html string")


def test_upsert_cases(spark):
    s = spark.createDataFrame(
        [("statements/A.json", "A1", T0), ("statements/B.json", "B1", T0)], "object_key string, body string, modified_at timestamp"
    )
    later = T0 + dt.timedelta(days=1)
    f = spark.createDataFrame(
        [
            (1, "B", later, later, 200, "B2", None),
            (2, "C", later, later, 200, "C1", None),
            (3, "A", later, later, 429, None, "quota"),
            (4, "B", T0 - dt.timedelta(days=1), later, 200, "B0", None),
        ],
        "request_id bigint, ticker string, requested_at timestamp, logged_at timestamp, http_status int, body string, error string",
    )
    merged = up.document_upsert(s, f)
    got = {r.object_key: (r.body, r.source) for r in merged.collect()}
    assert got == {"statements/A.json": ("A1", "stored"), "statements/B.json": ("B2", "fetched"), "statements/C.json": ("C1", "fetched")}
    again = up.document_upsert(merged, f)
    assert_same_rows(again, merged)
