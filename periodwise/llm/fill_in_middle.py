"""Fill-in-middle training text: a text's middle is moved to its end, behind marks, for a model to fill in.

A text is cut in two places between units: runs of ASCII letters, or single other characters.  Where it is cut, and in
which form it is written, follows from a hash of its id alone, so reruns agree:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* ``plain``: the text as it is, for a share of the texts, empty ones, and all that contain a mark themselves

Texts travel as pieces of at most ``PIECE`` units, keyed by document and place in the output.  One exchange brings a
document's pieces together, and a sort within each partition puts them in order, so a task reads them as a stream and
never holds more than a piece.  Checksums grow with that stream.  To restore a text, its pieces are found in the output by
the marks alone and sorted again within the partition, without another exchange.

A null text is an empty one, a null id is hashed as an empty one.  Repeated rows give one result each.  Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodwise.llm.common import whole_text
from periodwise.session import ship_package

PIECE = 8192
#: percent of the texts that are rearranged, and of those that begin with the suffix
REARRANGED, SUFFIX_FIRST = 90, 20
PREFIX, MIDDLE, SUFFIX = "<P>", "<M>", "<S>"
MARK = re.compile("(<[PMS]>)")
#: order of the parts in the output
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: order of the parts in the text; text without a mark comes first
PLACE = {"": 0, PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
ROWS_AT_ONCE = 512

SUMMARY = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()}
#: ``copy`` tells texts with the same id apart, ``place`` orders a document's pieces
KEY = ("doc_id", "copy", "place", "piece_no")


def unit_starts(text: str) -> np.ndarray:
    """Offsets of the units of a text, in code points."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = ((codes | 32) >= ord("a")) & ((codes | 32) <= ord("z"))
    inside = letter.copy()
    inside[1:] &= letter[:-1]
    inside[:1] = False
    return np.flatnonzero(~inside)


def rearrange(doc_id: int | None, text: str) -> tuple[dict, list[str]]:
    """How a text is written, and the pieces of its output; a mark always begins a piece."""
    starts = unit_starts(text)
    n = len(starts)
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, share, order = (int(digits[i : i + 8], 16) for i in range(0, 32, 8))

    def pieces(begin: int, end: int) -> list[str]:
        cuts = [*range(begin, end, PIECE), end]
        at = [int(starts[i]) if i < n else len(text) for i in cuts]
        return [text[a:b] for a, b in zip(at, at[1:])]

    if not text or MARK.search(text) or share % 100 >= REARRANGED:
        return {"n": n, "form": "plain"}, pieces(0, n) or [""]
    form = "spm" if order % 100 < SUFFIX_FIRST else "psm"
    low, high = sorted((first % (n + 1), second % (n + 1)))
    parts = {PREFIX: pieces(0, low), MIDDLE: pieces(low, high), SUFFIX: pieces(high, n)}
    sizes = {mark: sum(map(len, part)) for mark, part in parts.items()}
    output = []
    for mark in FORMS[form]:
        head, *rest = parts[mark] or [""]
        output += [mark + head, *rest]
    return {"n": n, "form": form, "prefix_chars": sizes[PREFIX], "middle_chars": sizes[MIDDLE]}, output


def batches_of(rows: Iterator[dict], names: list[str], kinds: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows gathered into small batches, so that long texts never pile up."""
    schema = pa.schema(list(zip(names, kinds)))
    waiting: list[dict] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_pylist(waiting, schema)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch.slice(start, 64).to_pylist()


def documents_in(rows: Iterator[dict]) -> Iterator[tuple[dict, Iterator[str], list[int]]]:
    """Sorted pieces as (first row, stream of pieces, number of equal documents); take each stream to its end.

    Equal documents share their keys, so their pieces alternate and only one of each is passed on.
    """
    row = next(rows, None)
    while row is not None:
        head, copies = row, [0]

        def stream() -> Iterator[str]:
            nonlocal row
            place = None
            while row is not None and (row["doc_id"], row["copy"]) == (head["doc_id"], head["copy"]):
                here = (row["place"], row["piece_no"])
                copies[0] += here == (head["place"], head["piece_no"])
                if here != place:
                    yield row["piece"]
                place = here
                row = next(rows, None)

        yield head, stream(), copies


def output_pieces(docs: DataFrame) -> DataFrame:
    """The rearranged texts as pieces, each document's in one partition and in order.

    Columns: doc_id, copy, place, piece_no, piece, and how the text is written: n (units), form, prefix_chars, middle_chars.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for doc in rows_of(batches):
                how, pieces = rearrange(doc["doc_id"], doc["text"])
                for number, piece in enumerate(pieces):
                    yield {"doc_id": doc["doc_id"], "copy": doc["copy"], "place": 0, "piece_no": number, "piece": piece, **how}

        yield from batches_of(rows(), [*KEY, "piece", *SUMMARY], [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string(), *SUMMARY.values()])

    texts = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text")).withColumn("copy", F.xxhash64("text"))
    cut = texts.mapInArrow(
        run,
        "doc_id bigint, copy bigint, place int, piece_no int, piece string, n bigint, form string, prefix_chars bigint, middle_chars bigint",
    )
    # the DataFrame form of repartitionAndSortWithinPartitions
    return cut.repartition("doc_id", "copy").sortWithinPartitions(*KEY)


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """doc_id, form and the whole rearranged text of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for head, pieces, copies in documents_in(rows_of(batches)):
                text = "".join(pieces)
                for _ in range(copies[0]):
                    yield {"doc_id": head["doc_id"], "form": head["form"], "text": text}

        yield from batches_of(rows(), ["doc_id", "form", "text"], [pa.int64(), pa.string(), pa.string()])

    return output_pieces(docs).mapInArrow(run, "doc_id bigint, form string, text string")


def checked_outputs(docs: DataFrame) -> DataFrame:
    """How every text is written, with the checksums of its output and of the text restored from that output."""
    last = max(PLACE.values()) + 1

    def read_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces again, now placed as in the text; each document ends with its summary."""

        def rows() -> Iterator[dict]:
            for head, pieces, copies in documents_in(rows_of(batches)):
                key = {"doc_id": head["doc_id"], "copy": head["copy"]}
                digest, place, number = hashlib.sha256(), 0, 0
                for piece in pieces:
                    digest.update(piece.encode("utf-8", "surrogatepass"))
                    for part in [piece] if head["form"] == "plain" else MARK.split(piece):
                        if head["form"] != "plain" and part in PLACE and part:
                            place = PLACE[part]
                        elif part:
                            yield {**key, "place": place, "piece_no": number, "piece": part}
                            number += 1
                summary = {name: head[name] for name in SUMMARY}
                yield {**key, "place": last, "piece_no": 0, "copies": copies[0], "output_sha256": digest.hexdigest(), **summary}

        yield from batches_of(
            rows(),
            [*KEY, "piece", "copies", "output_sha256", *SUMMARY],
            [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.string(), *SUMMARY.values()],
        )

    def read_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            digest = hashlib.sha256()
            for row in rows_of(batches):
                if row["place"] < last:
                    digest.update(row["piece"].encode("utf-8", "surrogatepass"))
                    continue
                for _ in range(row["copies"]):
                    yield {**row, "restored_sha256": digest.hexdigest()}
                digest = hashlib.sha256()

        names = ["doc_id", *SUMMARY, "output_sha256", "restored_sha256"]
        yield from batches_of(rows(), names, [pa.int64(), *SUMMARY.values(), pa.string(), pa.string()])

    summary = "n bigint, form string, prefix_chars bigint, middle_chars bigint"
    placed = output_pieces(docs).mapInArrow(
        read_outputs, f"doc_id bigint, copy bigint, place int, piece_no int, piece string, copies bigint, output_sha256 string, {summary}"
    )
    # rows stay in their partitions, so this only sorts
    in_order = placed.sortWithinPartitions(*KEY)
    return in_order.mapInArrow(read_restored, f"doc_id bigint, {summary}, output_sha256 string, restored_sha256 string")
