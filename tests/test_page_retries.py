"""Page retries from a stream, in batches of any size and over restarts, against plain Python."""

import datetime as dt
import os

import pytest

from periodwise.sources import tables as tb
from periodwise.streaming import retries
from tests import bruteforce as bf
from tests.compare import assert_same_rows


def in_order(rows):
    null_first = lambda v: (v is not None, v.encode() if isinstance(v, str) else v)
    return sorted(rows, key=lambda r: (bf.naive(r["fetched_at"]), null_first(r["http_status"]), null_first(r["html"])))


def expected(rows):
    seen, rounds = set(), {}
    for r in in_order(rows):
        if tuple(r.values()) in seen:
            continue
        seen.add(tuple(r.values()))
        of_url = rounds.setdefault(r["url"], [])
        if not of_url or of_url[-1][4] != "waiting":
            of_url.append([len(of_url) + 1, 0, bf.naive(r["fetched_at"]), None, None])
        last = of_url[-1]
        last[1], last[3] = last[1] + 1, bf.naive(r["fetched_at"])
        last[4] = "done" if r["http_status"] == 200 and r["html"] is not None else "given_up" if last[1] == 10 else "waiting"
    return [(url, *r, r[3] + dt.timedelta(seconds=60) if r[4] == "waiting" else None) for url, found in rounds.items() for r in found]


@pytest.mark.parametrize("batches", [1, 4])
def test_rounds(spark, data_dir, tmp_path, batches):
    odd = os.path.join(data_dir, "odd")
    pages = tb.ticker_pages(spark, odd if os.path.isdir(odd) else os.path.join(data_dir, "sf0.01"))
    rows = [r.asDict() for r in pages.collect()]
    # made-up responses: 23 failures in a row, two of them at the same time, and each row stored twice
    start = dt.datetime(2026, 1, 1)
    failures = [{**rows[0], "url": "u", "fetched_at": start + dt.timedelta(hours=max(i, 1)), "http_status": 500 + i, "html": None} for i in range(23)]
    rows = in_order([*rows, *failures, *failures])
    size = -(-len(rows) // batches)
    (tmp_path / "landing").mkdir()
    stream = spark.readStream.schema(pages.schema).parquet(str(tmp_path / "landing"))
    for begin in range(0, len(rows), size):
        # every batch is a stream started anew
        part = [tuple(r[c] for c in pages.columns) for r in rows[begin : begin + size]]
        spark.createDataFrame(part, pages.schema).write.mode("append").parquet(str(tmp_path / "landing"))
        retries.page_retries_stream(spark, stream, str(tmp_path / "store"), str(tmp_path / "checkpoint")).awaitTermination()
    assert_same_rows(retries.read_retries(spark, str(tmp_path / "store")), expected(rows))
