"""Column helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: arrays of tasks that one other task adds up, and levels of such sums: together enough for a million tasks
ADDED_AT_ONCE, LEVELS = 100, 3


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body mentions it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def whole_text(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The white-space separated words of a text."""
    return F.array_remove(F.split(text, SPACE), "")


def window_hashes(w: Column, size: int) -> Column:
    """A 64-bit hash for each run of ``size`` words; none when there are fewer words.

    ``w`` must be a plain column or a bound variable (see ``let``): it is read once per window.
    """
    return F.when(
        F.size(w) >= size,
        F.transform(
            F.sequence(F.lit(0), F.size(w) - F.lit(size)),
            lambda i: F.xxhash64(*[F.get(w, i + F.lit(k)) for k in range(size)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def summed_over_tasks(rows: DataFrame, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray], pieces: int = 16) -> np.ndarray:
    """The sum of one array per task, each of the same fixed length (a multiple of ``pieces``).

    The arrays are added on the executors, piece by piece and in levels: first those of ``ADDED_AT_ONCE`` tasks, then as
    many of these sums, and so on, so that no task reads an array of every other one.  Only the whole sum reaches the driver.
    """
    kind = "piece int, task int, numbers binary"

    def batches_of(parts: dict[tuple[int, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (piece, task), values in parts.items():
            columns = [pa.array([piece], pa.int32()), pa.array([task], pa.int32()), pa.array([values.tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["piece", "task", "numbers"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        yield from batches_of({(i, task): values for i, values in enumerate(np.split(part(batches).astype(np.float64), pieces))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for piece, task, numbers in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                totals[piece, task] = totals.get((piece, task), 0) + np.frombuffer(numbers)
        yield from batches_of(totals)

    sums = rows.mapInArrow(split, kind)
    for _ in range(LEVELS - 1):
        group = F.floor(F.col("task") / ADDED_AT_ONCE).cast("int")
        sums = sums.select("piece", group.alias("task"), "numbers").repartition("piece", "task").mapInArrow(add, kind)
    found = sums.select("piece", F.lit(0).alias("task"), "numbers").repartition(pieces, "piece").mapInArrow(add, kind).collect()
    return np.concatenate([np.frombuffer(row.numbers) for row in sorted(found, key=lambda row: row.piece)] or [np.zeros(0)])
