"""Fill-in-middle texts against a direct statement of the rearrangement, with restored texts and odd rows."""

import hashlib
import random
import re

from periodwise.llm import fill_in_middle

#: names that the operator uses itself, to show that extra columns do no harm
DOCUMENT = "doc_id bigint, text string, copy string, place int, piece string, n int, form int"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digits = sha256(f"1:{'' if doc_id is None else doc_id}")
    h = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), output


def test_outputs_and_restored_texts(spark, monkeypatch):
    r = random.Random(1)
    texts = ["".join(r.choices("ab Z.é漢😀\n<", k=r.randint(0, 60))) for _ in range(200)]
    # marks in a text, halves of marks, more than one piece, and one very long word
    texts += [None, "", "a <M> b", "<P", "S>", "<" * 9, "ab, " * 20_000, "x" * 300_000, "é" * 9000]
    rows = [(i, text, "x", 1, "y", 2, 3) for i, text in enumerate(texts)]
    # a repeated row, and one id with two texts
    rows += [rows[0], (1, "another text", "x", 1, "y", 2, 3), (None, "no id at all", "x", 1, "y", 2, 3)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    wanted = [expected(row[0], row[1]) for row in rows]
    checked = [tuple(row) for row in fill_in_middle.checked_outputs(docs).collect()]
    assert sorted(checked, key=str) == sorted(
        ((*want[:5], sha256(want[5]), sha256(row[1] or "")) for want, row in zip(wanted, rows)), key=str
    )
    whole = [tuple(row) for row in fill_in_middle.fill_in_middle(docs).collect()]
    assert sorted(whole, key=str) == sorted(((want[0], want[2], want[5]) for want in wanted), key=str)


def test_no_documents(spark):
    docs = spark.createDataFrame([], DOCUMENT)
    assert fill_in_middle.checked_outputs(docs).count() == fill_in_middle.fill_in_middle(docs).count() == 0
