"""Spans, counts and sums over many small random texts, each compared with a plain-Python version."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from periodwise.llm import decontamination, quality, secret_scan
from periodwise.llm.common import summed_over_tasks

WORD = re.compile("[^\x20\x09-\x0d]+")
KINDS = {
    # name: pattern, group that must be long enough, its least length
    "assign": (
        re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2,
        8,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]+"), 0, 32),
}


def texts_of(pieces, seed, n=400):
    """Made-up texts: random runs of the given pieces, many of them short, with repeated texts among them."""
    r = random.Random(seed)
    found = ["".join(r.choices(pieces, k=r.choice([0, 1, 3, 10, 40, 200]))) for _ in range(n)]
    return [*found, *found[:20], None, ""]


def rows_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_secret_spans(spark):
    # made-up credentials, cut so that they run into each other
    pieces = ["token", "API_KEY", "apikey", "PassWord", "secret", "=", ":", " ", "  ", "'", '"', "\n", "\t", "abcd1234", "x.y/z+", "é", "😀"]
    pieces += ["AKIA", "AKIA" + "Q7" * 6, "ABCD", "0f" * 8, "0f" * 16, "dead", "g", "ſ", "K"]
    texts = texts_of(pieces, 1)
    found = {r.doc_id: r for r in secret_scan.find_secrets(rows_of(spark, texts), more_rules=()).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        spans = sorted(
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, (pattern, group, least)) in enumerate(KINDS.items())
            for m in pattern.finditer(text or "")
            if len(m.group(group)) >= least
        )
        listed = ",".join(span for _, _, span in spans)
        counts = Counter(order for _, order, _ in spans)
        assert found[i].spans == listed, text
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == (counts[0], counts[1], counts[2])
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_quality_counts(spark):
    pieces = ["a", "b", " ", " ", " ", "\n", "\n", "\r", "\x0b", "#", "<|", "é", "😀", " ", " ", "same words stand here again ", "one line\n"]
    texts = texts_of(pieces, 2)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    found = {r.doc_id: r for r in quality.judge_quality(rows_of(spark, texts), labels).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(5)}
        expected = (
            len(words),
            sum(map(len, words)),
            len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)),
            len(repeated),
        )
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, text
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert row.base_failed == failed and row.kept != failed  # no labels, so no further cutoffs


@pytest.mark.parametrize("tasks", [1, 230])
def test_arrays_of_all_tasks_are_added(spark, tasks):
    def numbers(batches):
        total = np.zeros(32)
        for batch in batches:
            for k in batch["id"].to_pylist():
                total[k % 32] += k
        return total

    expected = np.bincount(np.arange(5000) % 32, weights=np.arange(5000))
    assert summed_over_tasks(spark.range(5000).repartition(tasks), numbers).tolist() == expected.tolist()


def test_benchmark_items_come_in_blocks_of_bounded_length():
    class Item:
        def __init__(self, n):
            self.ids = [0] * n

    limit = decontamination.WORDS_AT_ONCE
    items = [Item(n) for n in (5, limit, 3, limit - 4, 1, 9)]
    blocks = list(decontamination.item_blocks(iter(items)))
    assert [len(block) for block in blocks] == [2, 3, 1]
    assert [item for block in blocks for item in block] == items
