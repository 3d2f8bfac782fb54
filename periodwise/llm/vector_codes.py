"""Vectors as short codes: one small codebook for each part of the vectors, trained in whole numbers.

Every component becomes floor(``SCALE`` * x), and a vector is cut into ``PARTS`` equal parts.  A part is coded by the
nearest of at most ``ENTRIES`` entries of its codebook, ties to the lower index.  The codebooks start from the vectors
with the least ids and are improved in ``ROUNDS`` rounds, in which each entry becomes the mean of its parts.

Most entries are never compared with a part (LAESA).  Each part's distances to ``PIVOTS`` fixed points are computed
once and stored.  An entry is at least as far from a part as their distances to any pivot differ.  In every round the
entry with the least such bound is measured first, and only entries whose bound is below that distance are measured
after it.  Bounds only ever rule out entries that are farther away, so the result is the exact one.

Left out are vectors that are null, hold a null or non-finite component or one of ``LARGEST`` or more, or differ in
length from the vector with the least id; a length that ``PARTS`` does not divide leaves out all.  Repeated rows each get
their code.  With fewer vectors than entries, the codebooks are shorter.  Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodwise.operators.graphs import join_per_key, stored
from periodwise.session import ship_package

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
PIVOTS = 4
#: components below this size keep all distances exact in 64 bits
LARGEST = 1 << 16
BATCH = 4096


@dataclass
class Codebooks:
    """Whole-number entries [part, entry, position] and the fixed pivots [part, pivot, position]."""

    entries: np.ndarray
    pivots: np.ndarray

    def sha256(self) -> str:
        """Checksum of all components in order, as decimal text joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances along the last axis."""
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances [vector, part, pivot] of parts [vector, part, position] to the pivots of their position."""
    return np.sqrt(distances(parts[:, :, None], pivots[None]))


def nearest(parts: np.ndarray, to_pivots: np.ndarray, books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry and its squared distance, both [vector, part]."""
    found = np.empty((2, *parts.shape[:2]), np.int64)
    n_entries = books.entries.shape[1]
    for part, (entries, pivots) in enumerate(zip(books.entries, books.pivots, strict=True)):
        x, to_pivot = parts[:, part], to_pivots[:, part]
        bound = np.zeros((len(x), n_entries))
        for pivot, from_pivot in enumerate(np.sqrt(distances(pivots[:, None], entries[None]))):
            known = to_pivot[:, pivot, None]
            # stored distances have 24 significant bits
            np.maximum(bound, np.abs(known - from_pivot) - 1e-7 * known, out=bound)
        first = distances(x, entries[bound.argmin(axis=1)])
        row, entry = np.nonzero(bound <= np.sqrt(first)[:, None] + 1e-6)
        # the entry stands in the low digits, so that the least number is the nearest entry with the lowest index
        ranked = distances(x[row], entries[entry]) * n_entries + entry
        best = np.minimum.reduceat(ranked, np.searchsorted(row, np.arange(len(x)))) if len(x) else ranked
        found[1, :, part], found[0, :, part] = np.divmod(best, n_entries)
    return found[0], found[1]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and the components as whole numbers (in floating-point form), usable vectors only."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float(LARGEST)), F.lit(False)))
    return vectors.where(usable & (F.size("embedding") > 0)).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("float")).alias("numbers")
    )


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> Codebooks | None:
    """The parts of the vectors with the least ids; some of them, evenly spread, stay on as pivots."""
    first = vectors.orderBy("vec_id", "numbers").first()
    if first is None or len(first.numbers) % parts:
        return None
    same_length = vectors.where(F.size("numbers") == len(first.numbers))
    rows = [row.numbers for row in same_length.orderBy("vec_id", "numbers").limit(entries).collect()]
    start = np.array(rows).astype(np.int64).reshape(len(rows), parts, -1).swapaxes(0, 1)
    chosen = np.unique(np.linspace(0, len(rows) - 1, PIVOTS).astype(int))
    return Codebooks(start, start[:, chosen])


def arrays_of(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Record batches with their vectors cut into parts."""
    n_parts, _, width = books.entries.shape
    for batch in batches:
        for start in range(0, len(batch), BATCH):
            some = batch.slice(start, BATCH)
            yield some, some["numbers"].flatten().to_numpy().astype(np.int64).reshape(-1, n_parts, width)


def with_pivot_distances(vectors: DataFrame, books: Codebooks) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, parts in arrays_of(batches, books):
            known = pivot_distances(parts, books.pivots).astype(np.float32).reshape(len(parts), -1)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(known.ravel()), known.shape[1]).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([*some.columns, lists], [*some.schema.names, "to_pivots"])

    n_parts, _, width = books.entries.shape
    same_length = vectors.where(F.size("numbers") == n_parts * width)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return same_length.mapInArrow(run, f"{kinds}, to_pivots array<float>")


def coded(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Record batches with their parts, the entries nearest to them and the squared distances."""
    for some, parts in arrays_of(batches, books):
        known = some["to_pivots"].flatten().to_numpy().astype(np.float64).reshape(*parts.shape[:2], -1)
        yield some, parts, *nearest(parts, known, books)


def improved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean of its parts, rounded down; entries without parts stay."""
    n_parts, n_entries, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts * n_entries, width), np.int64)
        count = np.zeros(n_parts * n_entries, np.int64)
        for _, parts, index, _ in coded(batches, books):
            slot = (index + np.arange(n_parts) * n_entries).ravel()
            np.add.at(total, slot, parts.reshape(-1, width))
            count += np.bincount(slot, minlength=len(count))
        used = np.flatnonzero(count)
        sums = pa.array(total[used].tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(count[used]), sums], ["slot", "n", "sums"])

    per_task = vectors.mapInArrow(run, "slot int, n bigint, sums array<bigint>")
    # at most one row for each entry of the codebooks
    rows = per_task.groupBy("slot").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]).collect()
    entries = books.entries.reshape(-1, width).copy()
    for slot, n, *sums in rows:
        entries[slot] = [s // n for s in sums]
    return Codebooks(entries.reshape(books.entries.shape), books.pivots)


def encode(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks | None]:
    """(vec_id, label, code, error) for every usable vector, and the codebooks (None without a usable vector).

    ``code`` holds one byte for each part, ``error`` the sum of the squared distances.
    """
    ship_package(vectors.sparkSession)
    whole = whole_vectors(vectors)
    books = first_codebooks(whole, parts, entries)
    if books is None:
        return whole.limit(0).selectExpr("vec_id", "label", "CAST(NULL AS binary) AS code", "CAST(0 AS bigint) AS error"), None
    known = stored(with_pivot_distances(whole, books), "pivot-distances")
    for _ in range(rounds):
        books = improved(known, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, _, index, apart in coded(batches, books):
            codes = pa.array([row.tobytes() for row in index.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [some["vec_id"], some["label"], codes, pa.array(apart.sum(axis=1))], ["vec_id", "label", "code", "error"]
            )

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in whole.schema if f.name != "numbers")
    return stored(known.mapInArrow(run, f"{kinds}, code binary, error bigint"), "vector-codes"), books


def code_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, code in hexadecimal digits, its error, the error of all vectors with the same label, and the codebooks' checksum."""
    codes, books = encode(vectors)
    per_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_per_key(codes, per_label, "label").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books and books.sha256()).cast("string").alias("codebooks_sha256")
    )
