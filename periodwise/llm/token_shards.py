"""Token ids of a corpus as compressed shard files in document order.

A shard is one Parquet file with one row: the wavelet matrix of its ids, where each document starts, and how many tokens
(``before``) the task that wrote it had written by then.
Tokens can be read, counted and looked up from that file alone.  Shards follow each other in ascending doc_id
order (null first); a document is never split, so a task holds one shard and at most one longer document.

Null texts count as empty: only the end id is written.  Rows that share a doc_id are written next to each other,
in text order.  An empty corpus gives no shards.  Extra columns are ignored.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodwise.llm.common import whole_text
from periodwise.llm.wavelet import WaveletMatrix
from periodwise.session import ship_package, work_dir

SHARD = "shard bigint, before bigint, n_tokens bigint, doc_ids array<bigint>, doc_starts array<bigint>, planes array<binary>, counts array<binary>"
DOCUMENT = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
END_ID = 2
SHARD_TOKENS = 1 << 22
#: a shard's name is the number of its task, shifted by these bits, and its number within the task
TASK_BITS = 32

#: a blank between two characters that are not white space: byte-level vocabularies always start a new word there
WORD_START = re.compile(r"\x20(?<=\S\x20)(?=\S)")
CACHED_WORDS = 1 << 20
#: new words that are encoded as one text
WORDS_AT_ONCE = 1 << 10
#: how byte-level vocabularies write a blank and a line feed
WORD_STARTS = ("\u0120", "\u010a")
MARKS = ",.;:!?#$%&*"
#: letters below are letters in every version of Unicode that a tokenizer may have been built with
OLD_LETTERS = "\u0530"


class Encoder:
    """Encodes each distinct word once and joins the ids, which equals encoding the whole text.

    A word begins with the blank or line feed before it.  New words are encoded together, as one text; their ids begin where a
    token begins with either.  Marks behind a word are tokens of their own, so the word is looked up without them.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        vocabulary = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_word[[i for token, i in vocabulary.items() if token.startswith(WORD_STARTS)]] = True
        self.known: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, words: set[str]) -> None:
        """Add the ids of words, which have no blank inside and a line feed only in front."""
        ends = {word: core for word in words if (core := word.rstrip(MARKS)) != word and core[-1:].isalnum() and core[-1] < OLD_LETTERS}
        missing = [word for word in words.union(ends.values()) if word not in ends and word not in self.known]
        for low in range(0, len(missing), WORDS_AT_ONCE):
            some = missing[low : low + WORDS_AT_ONCE]
            ids = self._ids("".join([word if word[0] == "\n" else " " + word for word in some]))
            bounds = [*(np.flatnonzero(self.starts_word[ids]) * ids.itemsize).tolist(), ids.nbytes]
            joined = ids.tobytes()
            self.known.update(zip(some, [joined[a:b] for a, b in pairwise(bounds)], strict=True))
        for word, core in ends.items():
            marks = word[len(core) :]
            if marks not in self.marks:
                self.marks[marks] = self._ids(marks).tobytes()
            self.known[word] = self.known[core] + self.marks[marks]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, without special tokens around it."""
        apart: dict[str, bytes] = {}
        if " ".join(text.split()) == text.replace("\n", " "):
            first, *rest = text.replace("\n", " \n").split(" ")
        else:
            # white space beside other white space starts no word, so what it parts stays together
            first, *rest = WORD_START.split(text)
            apart = {word: self._ids(" " + word).tobytes() for word in set(rest) if " " in word or "\n" in word}
        new = set(rest).difference(self.known, apart)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            self.marks.clear()
            new = set(rest).difference(apart)
        self._learn(new)
        found = [apart[word] if word in apart else self.known[word] for word in rest] if apart else map(self.known.__getitem__, rest)
        return np.frombuffer(b"".join([self._ids(first).tobytes(), *found]), np.uint32)


_encoders: dict[str, Encoder] = {}


def encoder(content: str) -> Encoder:
    """The encoder for a vocabulary file's content, built once per Python worker."""
    if content not in _encoders:
        _encoders.clear()
        _encoders[content] = Encoder(content)
    return _encoders[content]


def write_shards(
    docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode every text, append ``end_id``, and write the shards below ``path``, which must not exist.

    ``vocabulary`` is the path of a byte-level vocabulary file, read where the job is started.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary, encoding="utf-8") as file:
        content = file.read()
    width = max(end_id, *encoder(content).tokenizer.get_vocab().values()).bit_length()
    shared = spark.sparkContext.broadcast(content)

    def shard(number: int, before: int, ids: list, parts: list) -> pa.RecordBatch:
        lengths = np.array([len(p) for p in parts], np.int64)
        planes, counts = WaveletMatrix.pack(np.concatenate(parts), width)
        # partitions follow each other in document order, and so do the shards of one partition
        name = (TaskContext.get().partitionId() << TASK_BITS) + number
        values = [name, before, int(lengths.sum()), ids, (np.cumsum(lengths) - lengths).tolist(), planes, counts]
        kinds = [*[pa.int64()] * 3, pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.list_(pa.binary())] * 2]
        names = ["shard", "before", "n_tokens", "doc_ids", "doc_starts", "planes", "counts"]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, size, number, before = [], [], 0, 0, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id.as_py())
                parts.append(np.append(encoder(shared.value).encode(text.as_py()), np.uint32(end_id)))
                size += len(parts[-1])
                if size >= shard_tokens:
                    yield shard(number, before, ids, parts)
                    ids, parts, size, number, before = [], [], 0, number + 1, before + size
        if parts:
            yield shard(number, before, ids, parts)

    ordered = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text")).repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(to_shards, SHARD).write.option("maxRecordsPerFile", 1)
    files.option("compression", "zstd").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Shard rows, each from its own file; ``WaveletMatrix(planes, counts, n_tokens)`` opens one."""
    return spark.read.schema(SHARD).parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place in the whole id stream and a checksum of its ids, decoded from the shards."""
    ship_package(spark)
    shards = read_shards(spark, path)
    # two numbers per task that wrote shards, of which there are at most spark.sql.shuffle.partitions
    task = F.shiftright("shard", TASK_BITS).alias("task")
    sizes = sorted(shards.groupBy(task).agg(F.max(F.col("before") + F.col("n_tokens")).alias("tokens")).collect())
    starts = dict(zip([s.task for s in sizes], np.cumsum([0] + [s.tokens for s in sizes]).tolist(), strict=False))
    before = spark.sparkContext.broadcast(starts)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["planes"], row["counts"], row["n_tokens"]).unpack().astype("<u4")
                bounds = [*row["doc_starts"], row["n_tokens"]]
                spans = list(zip(bounds, bounds[1:], strict=False))
                start = before.value[row["shard"] >> TASK_BITS] + row["before"]
                columns = {
                    "doc_id": row["doc_ids"],
                    "start": [start + a for a, _ in spans],
                    "n_tokens": [b - a for a, b in spans],
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in spans],
                }
                yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in columns.items()})

    return shards.mapInArrow(decode, DOCUMENT)


def tokenise(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Write the corpus to shards in the shared work folder and list its documents from them."""
    path = work_dir(docs.sparkSession, "token-shards")
    write_shards(docs, path, vocabulary)
    return read_documents(docs.sparkSession, path)
