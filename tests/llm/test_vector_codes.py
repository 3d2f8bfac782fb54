"""Vector codes against exhaustive search in plain whole numbers."""

import hashlib
import math
import random

import pytest

from periodwise.llm import vector_codes

#: names that the operator uses itself, to show that extra columns do no harm
VECTOR = "vec_id bigint, embedding array<float>, label int, numbers string, code int, error int, slot int"


def plain_codes(rows, entries=64, rounds=2, parts=16):
    rows = sorted((i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows)
    width = len(rows[0][2]) // parts

    def part(row, p):
        return row[2][p * width : (p + 1) * width]

    books = [[part(row, p) for row in rows[:entries]] for p in range(parts)]

    def nearest(row, p):
        return min((sum((a - b) ** 2 for a, b in zip(part(row, p), entry)), i) for i, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for row in rows:
                members.setdefault(nearest(row, p)[1], []).append(part(row, p))
            for i, found in members.items():
                books[p][i] = [sum(column) // len(found) for column in zip(*found)]
    checksum = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    coded = [(row[0], row[1], [nearest(row, p) for p in range(parts)]) for row in rows]
    per_label = {}
    for _, label, found in coded:
        per_label[label] = per_label.get(label, 0) + sum(d for d, _ in found)
    return [
        (i, "".join(f"{entry:02x}" for _, entry in found), sum(d for d, _ in found), per_label[label], checksum) for i, label, found in coded
    ]


@pytest.mark.parametrize("width, n", [(32, 300), (16, 40)])
def test_codes_equal_exhaustive_search(spark, width, n):
    r = random.Random(width)
    # few distinct values give many ties
    rows = [(i * 3, [r.choice([-0.5, 0.0, 0.01, 0.3, r.gauss(0, 1)]) for _ in range(width)], r.choice([1, 2])) for i in range(n)]
    rows = [(i, [float(x) for x in v], label) for i, v, label in rows]
    rows += [rows[5], (5000, rows[6][1], 2)]
    unusable = [(1, None, 1), (2, [0.5] * (width - 1) + [None], 1), (4, [0.5] * (width - 1) + [math.nan], 1)]
    unusable += [(7, [math.inf] * width, None), (8, [], 1), (10, [0.5] * (width + 1), 1), (11, [1e30] * width, 1)]
    table = spark.createDataFrame([(*row, "x", 1, 2, 3) for row in rows + unusable], VECTOR).repartition(3)
    # 32-bit components are what the table holds
    stored = [(row.vec_id, row.embedding, row.label) for row in table.collect() if (row.vec_id, row.label) in {(a, c) for a, _, c in rows}]
    assert sorted(tuple(row) for row in vector_codes.code_vectors(table).collect()) == sorted(plain_codes(stored))


def test_null_labels_count_together_and_no_vectors_give_no_codes(spark):
    table = spark.createDataFrame([(i, [float(i)] * 16, None, "x", 1, 2, 3) for i in range(70)], VECTOR)
    rows = vector_codes.code_vectors(table).collect()
    assert {row.label_error for row in rows} == {sum(row.error for row in rows)} and len(rows) == 70
    assert vector_codes.code_vectors(table.limit(0)).collect() == []
    assert vector_codes.code_vectors(table.selectExpr("* EXCEPT (embedding)", "array(0.5F) AS embedding")).collect() == []
