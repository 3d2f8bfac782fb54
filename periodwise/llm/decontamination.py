"""Documents that repeat or paraphrase benchmark items, found by latent semantic retrieval.

1. Every text is cut into steps of ``STEP`` words; their TF-IDF vectors over hashed words form one tall matrix.  One
   distributed pass multiplies its Gram matrix with random vectors, from which the driver derives the leading
   singular vectors and values (a randomised SVD in Nystrom form).
2. Two neighbouring steps make a passage.  Passages and pieces of the items are projected onto the singular vectors,
   scaled to equal variance, and compared by cosine.
3. Where the cosine is high, the longest common subsequence of the item's words and the text around the passage
   decides: a leak shares ``COPIED`` of the item's words in order, or ``PARAPHRASED`` of them and the item's answer.
   Items without an ``answer`` column are answered by their last ``ANSWER_WORDS`` words.

Words are compared in lower case without punctuation.  Null and empty texts and items match nothing.  Each row of
``docs`` is searched whole, in the task that reads it; the items are the query set and are searched for in blocks of
``WORDS_AT_ONCE`` words.  Repeated items are reported one by one; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from periodwise.llm.common import summed_over_tasks, whole_text
from periodwise.operators.graphs import stored
from periodwise.session import ship_package

STEP = 8
FEATURES = 1 << 14
RANK = 64
#: least cosine, and least number of common words, of a passage and a piece of an item to be looked at closely
CANDIDATE, COMMON_WORDS = 0.4, 6
COPIED, PARAPHRASED = 0.7, 0.5
ANSWER_WORDS = 5
WORDS_AT_ONCE = 1 << 18
#: passages and pieces of items whose cosines are held at the same time
PASSAGES_AT_ONCE, PIECES_AT_ONCE = 1 << 12, 1 << 14


def word_ids(text: Column) -> Column:
    """A 31-bit hash for each word of a text."""
    found = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")
    return F.transform(found, lambda w: F.pmod(F.xxhash64(w), F.lit((1 << 31) - 1)).cast("int"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Row blocks with their word ids, the first word of every step, and the row of every step."""
    for batch in batches:
        ends = np.cumsum(np.diff(batch["ids"].offsets.to_numpy()))
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, done + WORDS_AT_ONCE, side="right")), start + 1)
            part = batch.slice(start, stop - start)
            lengths = np.diff(part["ids"].offsets.to_numpy())
            steps = -(-lengths // STEP)
            row = np.repeat(np.arange(len(part)), steps)
            within = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
            yield part, part["ids"].flatten().to_numpy(), np.repeat(np.cumsum(lengths) - lengths, steps) + within * STEP, row
            start = stop


def _step_words(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """[step, place]: the hashed words of each step, with ``FEATURES`` where a text ends inside it."""
    ends = np.r_[starts[1:], len(ids)][:, None] if len(starts) else np.zeros((0, 1), int)
    places = starts[:, None] + np.arange(STEP)
    return np.where(places < ends, ids[np.minimum(places, max(len(ids) - 1, 0))] % FEATURES, FEATURES)


def _project(words: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The sum of the basis rows of each step's words."""
    padded = np.vstack([basis, np.zeros((1, basis.shape[1]), np.float32)])
    total = np.zeros((len(words), basis.shape[1]), np.float32)
    for place in range(words.shape[1]):
        total += padded[words[:, place]]
    return total


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """log(steps / steps with the word) for each hashed word, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(FEATURES)
        for _, ids, _, _ in _parts(batches):
            total += np.bincount(ids % FEATURES, minlength=FEATURES)
        return total

    found = summed_over_tasks(texts, count)
    total = found.sum() / STEP if len(found) else 1.0
    return np.log1p(total / np.maximum(found if len(found) else np.zeros(FEATURES), 1)).astype(np.float32)


def latent_basis(texts: DataFrame, idf: np.ndarray) -> np.ndarray:
    """[hashed word, dimension]: TF-IDF weight times leading singular vector over singular value."""
    random = np.random.default_rng(1).standard_normal((FEATURES, RANK)).astype(np.float32)
    weighted = random * idf[:, None]

    def multiply(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((FEATURES, RANK))
        for _, ids, starts, _ in _parts(batches):
            if len(starts):
                words = _step_words(ids, starts)
                order = np.argsort(words.ravel().astype(np.uint16), kind="stable")
                feature, first = np.unique(words.ravel()[order], return_index=True)
                by_word = np.take(np.ascontiguousarray(_project(words, weighted).T), order // STEP, axis=1)
                sums = np.add.reduceat(by_word, first, axis=1).T
                total[feature[feature < FEATURES]] += sums[feature < FEATURES]
        return total.ravel()

    product = summed_over_tasks(texts, multiply)
    if not product.any():
        return np.zeros((FEATURES, RANK), np.float32)
    product = product.reshape(FEATURES, RANK) * idf[:, None]
    values, vectors = np.linalg.eigh(random.T @ product)
    usable = values > values[-1] * 1e-9
    left, singular, _ = np.linalg.svd(product @ vectors[:, usable] / np.sqrt(values[usable]), full_matrices=False)
    kept = singular > singular[0] * 1e-6
    return (left[:, kept] / singular[kept] * idf[:, None]).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, by bit rows (Hyyro, "Bit-parallel LCS-length computation", 2004)."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


class Items:
    """A block of benchmark items with the projections of their pieces, each as long as a passage."""

    def __init__(self, rows: list[Row], basis: np.ndarray):
        self.basis = basis
        self.keys = [row.item_id for row in rows]
        self.words = [row.ids for row in rows]
        self.answers = [row.answer or row.ids[-ANSWER_WORDS:] for row in rows]
        pieces, owner, piece_words = [], [], []
        for k, words in enumerate(self.words):
            for start in range(0, max(len(words) - STEP, 1), STEP // 2):
                piece = np.array(words[start : start + 2 * STEP])
                pieces.append(basis[piece % FEATURES].sum(axis=0))
                piece_words.append(np.pad(piece, (0, 2 * STEP - len(piece)), constant_values=-1))
                owner.append(k)
        self.owner, self.piece_words = np.array(owner), np.array(piece_words).T.copy()
        self.pieces = _unit(np.array(pieces)).T

    def candidates(self, passages: np.ndarray, words: np.ndarray) -> set[tuple[int, int]]:
        """(passage, item) pairs that are close in the latent space and share words."""
        words = words.T.copy()
        found = set()
        for low in range(0, len(self.owner), PIECES_AT_ONCE):
            pieces = self.pieces[:, low : low + PIECES_AT_ONCE]
            near = np.flatnonzero(passages @ pieces > CANDIDATE)
            for some in range(0, len(near), 1 << 14):
                p, q = np.divmod(near[some : some + (1 << 14)], pieces.shape[1])
                q += low
                wanted = self.piece_words[:, q]
                present = np.zeros(wanted.shape, bool)
                for word in words[:, p]:
                    present |= wanted == word
                close = present.sum(axis=0) >= np.minimum(COMMON_WORDS, (wanted >= 0).sum(axis=0) // 2 + 1)
                found.update(zip(p[close].tolist(), self.owner[q[close]].tolist(), strict=True))
        return found

    def check(self, item: int, text: np.ndarray, at: int) -> tuple[float, bool]:
        """The share of an item found in order around a passage, and whether its answer stands there."""
        words, answer = self.words[item], self.answers[item]
        near = text[max(at - len(words), 0) : at + len(words) + 2 * STEP].tolist()
        shared = sum(map(set(near).__contains__, words))
        if shared < PARAPHRASED * len(words):  # no common subsequence is longer than that
            return 0.0, False
        answered = any(near[i : i + len(answer)] == answer for i in range(len(near) - len(answer) + 1))
        return common_subsequence(words, near) / len(words), answered


def item_blocks(rows: Iterator[Row]) -> Iterator[list[Row]]:
    """The items in blocks of about ``WORDS_AT_ONCE`` words, which bounds what each worker holds of them."""
    block, size = [], 0
    for row in rows:
        block.append(row)
        size += len(row.ids)
        if size >= WORDS_AT_ONCE:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search(texts: DataFrame, items: Items) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for part, ids, starts, row in _parts(batches):
            steps = _project(_step_words(ids, starts), items.basis)
            follows = np.r_[row[1:] == row[:-1], False] if len(row) else np.zeros(0, bool)
            passages = _unit(steps + np.where(follows[:, None], np.roll(steps, -1, axis=0), 0))
            lengths = np.diff(part["ids"].offsets.to_numpy())
            first = np.cumsum(lengths) - lengths
            best: dict[tuple[int, int], tuple[float, bool]] = {}
            padded = np.r_[ids, np.full(2 * STEP, -2, ids.dtype)]
            for low in range(0, len(passages), PASSAGES_AT_ONCE):
                some = slice(low, low + PASSAGES_AT_ONCE)
                words = padded[starts[some, None] + np.arange(2 * STEP)]
                for p, item in items.candidates(passages[some], words):
                    p += low
                    r = int(row[p])
                    text = ids[first[r] : first[r] + lengths[r]]
                    found = items.check(item, text, int(starts[p] - first[r]))
                    best[r, item] = max(found, best.get((r, item), found))
            leaks = [(r, i, s, a) for (r, i), (s, a) in best.items() if s >= COPIED or s >= PARAPHRASED and a]
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"].take(pa.array([leak[0] for leak in leaks], pa.int64())),
                    pa.array([items.keys[leak[1]] for leak in leaks], pa.int64()),
                    pa.array([leak[2] for leak in leaks], pa.float64()),
                    pa.array([leak[3] for leak in leaks], pa.bool_()),
                ],
                ["doc_id", "item_id", "shared", "answered"],
            )

    return texts.mapInArrow(run, "doc_id bigint, item_id bigint, shared double, answered boolean")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, shared, answered) for every item that a document holds."""
    ship_package(docs.sparkSession)
    texts = stored(docs.select("doc_id", word_ids(whole_text()).alias("ids")), "text-words")
    basis = latent_basis(texts, inverse_frequencies(texts))
    answer = word_ids(F.col("answer")) if "answer" in benchmark.columns else F.lit(None).cast("array<int>")
    items = benchmark.select(F.col("item_id").cast("bigint"), word_ids(whole_text()).alias("ids"), answer.alias("answer"))
    items = items.where(F.size("ids") > 0)
    found = [_search(texts, Items(block, basis)) for block in item_blocks(items.toLocalIterator())]
    nothing = texts.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, shared double, answered boolean")
    return reduce(DataFrame.unionByName, found) if found else nothing


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    leaked = stored(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaked-documents")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
