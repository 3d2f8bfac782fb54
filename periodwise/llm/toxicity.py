"""Toxic spans and document scores from a linear-chain conditional random field.

Each word of a text is tagged as offending or not, from the word itself, its two neighbours and the tag before it.  The
squares of a document's forward-backward marginals add up to its number of offending words, in which the many words that
only might offend hardly count, however long the text.  A logistic curve turns that number into the probability that
readers would mark the document as toxic.

Readers mark documents, not words, so the words to learn from are labelled first: in documents marked as toxic, a word
offends if it stands there far more often than chance allows.  A word counts once for each document and once for each
pair of neighbours, whichever is less, so neither copies of one document nor a word it keeps repeating prove anything.
A stem offends if many different words with it do, and then stands for all its words, also those never seen before.

The model learns from at most ``SAMPLE_DOCS`` labelled documents of up to ``SAMPLE_CHARS`` characters, spread by a hash of
their id.  Everything else reads whole texts.  Null and empty texts score as texts without an offending word.  Without
labels of both kinds, all documents score the share of toxic labels (0 without labels).  Repeated rows each get a result,
extra columns are ignored, and documents with several labels are toxic if one label says so.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodwise.llm.common import whole_text
from periodwise.session import ship_package

SAMPLE_DOCS = 4000
SAMPLE_CHARS = 20_000
#: expected number of words taken for offending ones by chance
CHANCE = 0.1
#: documents that must hold a word for the model to tell it from others
COMMON = 3
#: lengths of the word beginnings that may be stems, and the share of toxic documents among those that hold one
STEMS, STEM_SHARE = range(3, 9), 0.9
#: training steps, and how much each weight is drawn to zero
STEPS, PULL = 25, 0.1
#: documents scored at or above this are predicted to be toxic
TOXIC_FROM = 0.7
LANE = 256
CHARS_AT_ONCE = 4_000_000

WORD = re.compile(r"[^\W\d_]+")
#: vocabulary entries for words that are not in it and for the outside of a document
OTHER, OUTSIDE = 0, 1


def words_of(text: str) -> list[str]:
    return list(map(str.lower, WORD.findall(text)))


def tail(hits: int, trials: int, share: float) -> float:
    """Probability of at least ``hits`` successes (binomial)."""
    logs = [
        math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1) + k * math.log(share) + (trials - k) * math.log1p(-share)
        for k in range(hits, trials + 1)
    ]
    return math.fsum(map(math.exp, logs))


def beyond_chance(hits: int, misses: int, share: float, candidates: int) -> bool:
    return tail(hits, hits + misses, share) < CHANCE / max(1, candidates)


def offending_words(texts: list[list[str]], toxic: list[bool]) -> set[str]:
    """Words that mark toxic documents, beyond chance and more often than not."""
    documents = (defaultdict(set), defaultdict(set))
    neighbours = (defaultdict(set), defaultdict(set))
    candidates = {word for words, label in zip(texts, toxic, strict=True) if label for word in words}
    for number, (words, label) in enumerate(zip(texts, toxic, strict=True)):
        for before, word, after in zip(["", *words], words, [*words[1:], ""]):
            if word in candidates:
                documents[label][word].add(number)
                neighbours[label][word].add((before, after))
    share = sum(toxic) / len(toxic)
    found = set()
    for word in candidates:
        hits, misses = (min(len(documents[label].get(word, ())), len(neighbours[label].get(word, ()))) for label in (True, False))
        if hits > misses and beyond_chance(hits, misses, share, len(candidates)):
            found.add(word)
    return found


def offending_stems(texts: list[list[str]], toxic: list[bool]) -> set[str]:
    """Word beginnings whose many different words hardly occur but in toxic documents."""
    longer = defaultdict(set)
    hits, misses = Counter(), Counter()
    for words, label in sorted(zip(map(set, texts), toxic, strict=True), key=lambda pair: not pair[1]):
        stems = {word[:size] for word in words for size in STEMS if len(word) > size and (label or word[:size] in hits)}
        (hits if label else misses).update(stems)
        if label:
            for word in words:
                for size in STEMS:
                    if len(word) > size:
                        longer[word[:size]].add(word)
    share = sum(toxic) / len(toxic)
    return {
        stem
        for stem, n in hits.items()
        if n >= STEM_SHARE * (n + misses[stem]) and beyond_chance(min(n, len(longer[stem])), misses[stem], share, len(hits))
    }


@dataclass
class Tagger:
    """A two-state chain over words: weights of the offending state against the other one."""

    vocabulary: dict[str, int] = field(default_factory=dict)
    #: offending stems, for words that are not in the vocabulary
    stems: dict[str, int] = field(default_factory=dict)
    #: weights of a word for its own tag, and for the tags of the words after and before it
    weights: np.ndarray = field(default_factory=lambda: np.zeros((3, 2)))
    #: log weights of tag pairs [tag, next tag] and, last, of an offending first word
    steps: np.ndarray = field(default_factory=lambda: np.zeros(5))
    #: logistic curve over the logarithm of the number of offending words
    curve: tuple[float, float] = (-math.inf, 0.0)

    def other(self, word: str) -> int:
        """The entry of the longest known stem of a word."""
        return next((self.stems[word[:size]] for size in reversed(STEMS) if word[:size] in self.stems), OTHER)

    def numbers(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Vocabulary entries of all words, each text behind an entry for the outside; and where the texts begin."""
        entries: list[int] = []
        begins = []
        for words in texts:
            begins.append(len(entries))
            entries.append(OUTSIDE)
            entries.extend([self.vocabulary.get(word) or self.other(word) for word in words])
        return np.array(entries, np.int32), np.array(begins, np.int64)

    def chain(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word, the odds of an offending tag given the words up to it, those after it, and by itself."""
        own, before, after = self.weights
        odds = own[entries] + before[np.roll(entries, 1)] + after[np.roll(entries, -1)]
        outside = entries == OUTSIDE
        odds = np.where(outside, 0.0, np.exp(np.clip(odds, -30, 30)))
        # the outside always has the clean tag, which also keeps neighbouring texts apart
        stay, enter, leave, remain = np.exp(self.steps[:4])
        begin = np.exp(self.steps[4])

        def forward(value: np.ndarray, here: np.ndarray, _: np.ndarray, first: np.ndarray) -> np.ndarray:
            return here * np.where(first, begin, (enter + remain * value) / (stay + leave * value))

        def backward(value: np.ndarray, _: np.ndarray, later: np.ndarray, ends: np.ndarray) -> np.ndarray:
            value = later * value
            return np.where(ends, 1.0, (leave + remain * value) / (stay + enter * value))

        up_to = along(forward, odds, odds, np.roll(outside, 1))
        since = along(backward, odds[::-1], np.roll(odds, -1)[::-1], np.roll(outside, -1)[::-1])[::-1]
        return up_to, since, odds

    def marginals(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each word offends, 0 for the entry before each text; and where the texts begin."""
        entries, begins = self.numbers(texts)
        up_to, since, _ = self.chain(entries)
        odds = up_to * since
        return odds / (1 + odds), begins

    def score(self, marginals: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Probability of a toxic label for each text."""
        level, slope = self.curve
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-level - slope * offence(marginals, begins)))


def offence(marginals: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Logarithm of the number of offending words of each text, 0 for none."""
    return np.log1p(10 * np.add.reduceat(marginals**2, begins))


def along(step, here: np.ndarray, later: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """A recursion over a long row of values, run in lanes side by side.

    Each lane hands its last value to the next one and runs again until no value changes; a chain forgets its start
    quickly, so a few runs do.
    """
    lanes = -(-len(here) // LANE)
    pad = lanes * LANE - len(here)
    here, later, flags = (np.ascontiguousarray(np.pad(a, (0, pad)).reshape(lanes, LANE).T) for a in (here, later, flags))
    values = np.zeros((LANE, lanes))
    start = np.zeros(lanes)
    while True:
        value = start
        for i in range(LANE):
            value = values[i] = step(value, here[i], later[i], flags[i])
        handed = np.concatenate([[0.0], value[:-1]])
        if np.allclose(handed, start, rtol=1e-12, atol=1e-300):
            return values.T.ravel()[: len(values.T.ravel()) - pad]
        start = handed


def train(texts: list[str], toxic: list[bool]) -> Tagger:
    """A tagger learned from whole documents and their labels."""
    if not any(toxic) or all(toxic):
        return Tagger(curve=(math.inf if any(toxic) else -math.inf, 0.0))
    # equal texts prove nothing twice
    labels: dict[str, bool] = {}
    for text, label in zip(texts, toxic, strict=True):
        labels[text] = labels.get(text, False) or label
    split, toxic = [words_of(text) for text in labels], list(labels.values())
    offending = offending_words(split, toxic)

    stems = offending_stems(split, toxic)
    held_by = Counter(word for words in split for word in set(words))
    entry = {stem: i for i, stem in enumerate(sorted(stems), 2)}
    tagger = Tagger(stems=entry)
    known = sorted(word for word, n in held_by.items() if (n >= COMMON or word in offending) and tagger.other(word) == OTHER)
    tagger.vocabulary = {word: i for i, word in enumerate(known, 2 + len(stems))}
    size = 2 + len(stems) + len(known)
    tagger.weights = np.zeros((3, size))
    entries, begins = tagger.numbers(split)
    offends = np.zeros(size, bool)
    offends[[*entry.values(), *(tagger.vocabulary[word] for word in offending if word in tagger.vocabulary)]] = True
    tags = offends[entries] & np.repeat(toxic, np.diff([*begins, len(entries)]))
    fit_chain(tagger, entries, tags)

    marginals, _ = tagger.marginals(split)
    tagger.curve = fit_curve(offence(marginals, begins), np.array(toxic, float))
    return tagger


def fit_chain(tagger: Tagger, entries: np.ndarray, tags: np.ndarray) -> None:
    """Maximise the likelihood of the tags, less a penalty on large weights.

    The chain starts from the observed frequencies of the tag pairs.  Each weight then moves by its own slope and
    curvature, damped because several weights share in each word, and by 1 at most.
    """
    size = tagger.weights.shape[1]
    inside = entries != OUTSIDE
    first = np.roll(~inside, 1) & inside
    pairs = inside & ~first
    words = (entries, np.roll(entries, 1), np.roll(entries, -1))
    seen = np.array([*(np.sum(pairs & (np.roll(tags, 1) == a) & (tags == b)) for a in (0, 1) for b in (0, 1)), np.sum(first & tags)], float)
    usual = np.log((seen[:4] + 0.5).reshape(2, 2) / (seen[:4] + 0.5).reshape(2, 2).sum(axis=1, keepdims=True)).ravel()
    usual = np.append(usual, np.log((seen[4] + 0.5) / (first.sum() + 1)))
    params = np.append(np.zeros(3 * size), usual)
    centre = params.copy()
    for _ in range(STEPS):
        tagger.weights, tagger.steps = params[:-5].reshape(3, size), params[-5:]
        up_to, since, odds = tagger.chain(entries)
        chance = np.where(inside, up_to * since / (1 + up_to * since), 0.0)
        # chances of the tag pairs of each word and the one before it
        now, last = (odds * since)[pairs], np.roll(up_to, 1)[pairs]
        stay, enter, leave, remain = np.exp(tagger.steps[:4])
        joint = np.array([np.full(len(now), stay), enter * now, leave * last, remain * last * now])
        joint /= joint.sum(axis=0)
        expected = np.append(joint.sum(axis=1), chance[first].sum())
        unsure = chance * (1 - chance)
        slope = np.concatenate([*(np.bincount(at, tags - chance, size) for at in words), seen - expected])
        curvature = np.concatenate([*(np.bincount(at, unsure, size) for at in words), (joint * (1 - joint)).sum(axis=1), [unsure[first].sum()]])
        params = params + np.clip((slope - PULL * (params - centre)) / (4 * curvature + PULL), -1, 1)
    tagger.weights, tagger.steps = params[:-5].reshape(3, size), params[-5:]


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Level and slope of a logistic regression, by Newton's method with a weak pull towards zero."""
    rows = np.stack([np.ones_like(x), x])
    found = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-found @ rows))
        pull = np.array([0.0, 0.01])
        curvature = (rows * (p * (1 - p))) @ rows.T + np.diag(pull + 1e-9)
        found = found + np.linalg.solve(curvature, rows @ (y - p) - pull * found)
    return float(found[0]), float(found[1])


def train_tagger(docs: DataFrame, labels: DataFrame) -> Tagger:
    """Learn from documents (doc_id, text) and labels (doc_id, toxic), the same ones on every run."""
    marked = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # bounded, so the texts are not shuffled
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    texts = docs.where(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text")
    rows = texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic").sort("text", "toxic").collect()
    return train([row.text for row in rows], [row.toxic == 1 for row in rows])


def offsets(text: str, offending: np.ndarray) -> str:
    """Runs of offending words as start:end in code points, end exclusive, joined by commas."""
    found: list[list[int]] = []
    last = -2
    for i, word in enumerate(WORD.finditer(text)):
        if offending[i]:
            if last == i - 1:
                found[-1][1] = word.end()
            else:
                found.append([word.start(), word.end()])
            last = i
    return ",".join(f"{start}:{end}" for start, end in found)


def score_documents(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """doc_id, score and the offending spans for each row of ``docs``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def scored(texts: list[str]) -> tuple[list[float], list[str]]:
        split = [words_of(text) for text in texts]
        marginals, begins = shared.value.marginals(split)
        offending = marginals >= 0.5
        counts = np.add.reduceat(offending, begins, dtype=np.int64)
        spans = [offsets(text, offending[b + 1 :]) if n else "" for text, b, n in zip(texts, begins, counts, strict=True)]
        return shared.value.score(marginals, begins).tolist(), spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(batch["n_chars"].to_numpy())
            start = 0
            while start < len(batch):
                done = ends[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(ends, done + CHARS_AT_ONCE, "right")))
                some = batch.slice(start, end - start)
                score, spans = scored(some["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([some["doc_id"], pa.array(score, pa.float64()), pa.array(spans, pa.string())], ["doc_id", "score", "spans"])
                start = end

    rows = docs.select("doc_id", whole_text().alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, spans string")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, never learned from, to measure the scores on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_held_out(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted and spans, learned without the held-out third."""
    tagger = train_tagger(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_documents(docs, tagger).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans"
    )
