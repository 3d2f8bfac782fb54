"""Language identification by cross-parsing entropy.

For each language, a suffix automaton holds all substrings of a sample of labelled text.  A text is cut greedily
into the longest phrases that the sample contains; a text in the same language needs few, long phrases.  The
language with the fewest phrases wins, ties by name.

The samples are bounded: ``SAMPLE_DOCS`` documents per language, spread by a hash of their id, of which at most
``SAMPLE_CHARS`` characters are learned.  Everything else reads whole texts.  Texts are compared in lower case with
runs of other characters than letters as one blank, and cut into lines of ``LINE`` characters that are parsed in
step, so that one long text costs no more than many short ones.

Null texts and texts without a letter are ``und`` with score 0.  Without any labelled text, every text is.  Each row
gives one result; extra columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodwise.llm.common import whole_text
from periodwise.session import ship_package

SAMPLE_DOCS = 64
SAMPLE_CHARS = 60_000
LINE = 256
#: symbols: one for each of the LETTERS most frequent characters, DIGITS that spell the other characters of the samples,
#: and a last one for characters that no sample contains
ALPHABET, DIGITS = 64, 16
LETTERS = ALPHABET - DIGITS - 1
BATCH_LINES = 1 << 13
UNKNOWN = "und"


def normalised(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))


def suffix_automaton(symbols: np.ndarray) -> np.ndarray:
    """Transitions [state, symbol] of the smallest automaton that accepts every substring; 0 where none leads on.

    The initial state is 0, which no transition enters.
    """
    size = 2 * len(symbols) + 2
    table = np.zeros((size, ALPHABET), np.int32)
    link, length = [-1] + [0] * size, [0] * (size + 1)
    last, used = 0, 1
    for symbol in symbols.tolist():
        new, used = used, used + 1
        length[new] = length[last] + 1
        state = last
        while state >= 0 and not table[state, symbol]:
            table[state, symbol] = new
            state = link[state]
        if state >= 0:
            target = int(table[state, symbol])
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy, used = used, used + 1
                table[copy], link[copy], length[copy] = table[target], link[target], length[state] + 1
                while state >= 0 and table[state, symbol] == target:
                    table[state, symbol] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return table[:used]


def count_phrases(table: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Phrases per row of ``lines``: symbols padded with -1."""
    flat = table.ravel()
    state = np.zeros(len(lines), np.int32)
    phrases = np.zeros(len(lines), np.int64)
    for column in np.ascontiguousarray(lines.T):
        here = column >= 0
        onward = flat[state * ALPHABET + np.where(here, column, 0)]
        # a new phrase begins where the last one cannot go on; an unseen symbol is a phrase of its own
        begins = here & ((onward == 0) | (state == 0))
        phrases += begins
        state = np.where(here, np.where(begins, flat[np.where(here, column, 0)], onward), state)
    return phrases


def _symbols(text: str, ranks: np.ndarray) -> np.ndarray:
    """The symbols of a text, given the rank by frequency of every character in the samples, and -1 for others."""
    rank = ranks[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    symbols = np.where(rank < 0, ALPHABET - 1, rank).astype(np.int8)
    spelled = rank >= LETTERS
    if not spelled.any():
        return symbols
    width = next(n for n in range(1, 7) if DIGITS**n > ranks.max() - LETTERS)
    digits = LETTERS + (rank[:, None] - LETTERS) // DIGITS ** np.arange(width) % DIGITS
    digits[~spelled, 0] = symbols[~spelled]
    return digits[spelled[:, None] | (np.arange(width) == 0)].astype(np.int8)


class Model:
    """One automaton per language over a shared alphabet."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.ranks = np.full(0x110000, -1, np.int32)
        for rank, (char, _) in enumerate(Counter("".join(samples.values())).most_common()):
            self.ranks[ord(char)] = rank
        self.tables = [suffix_automaton(_symbols(samples[name], self.ranks)) for name in self.languages]
        for table in self.tables:
            table[:, ALPHABET - 1] = 0

    def phrases(self, texts: list[str]) -> np.ndarray:
        """[text, language] phrase counts."""
        symbols = [_symbols(text, self.ranks) for text in texts]
        rows = np.array([-(-len(s) // LINE) for s in symbols])
        owner = np.repeat(np.arange(len(texts)), rows)
        padded = [np.pad(s, (0, n * LINE - len(s)), constant_values=-1) for s, n in zip(symbols, rows, strict=True)]
        lines = np.concatenate(padded).reshape(-1, LINE)
        total = np.zeros((len(texts), len(self.tables)), np.int64)
        for start in range(0, len(lines), BATCH_LINES):
            part = slice(start, start + BATCH_LINES)
            for k, table in enumerate(self.tables):
                np.add.at(total[:, k], owner[part], count_phrases(table, lines[part]))
        return total


def learn(labelled: DataFrame) -> Model:
    """A model of every non-null ``lang`` among rows with doc_id, text and lang."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # the smallest hash in each of SAMPLE_DOCS groups: one narrow row per language and group reaches the driver
    order = F.xxhash64("doc_id", F.lit("sample"))
    picked = usable.groupBy("lang", F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_DOCS))).agg(
        F.min_by("doc_id", F.struct(order, "doc_id")).alias("doc_id")
    )
    ids = [row.doc_id for row in picked.select("doc_id").collect()]
    per_doc = SAMPLE_CHARS // SAMPLE_DOCS * 4
    texts = usable.where(F.col("doc_id").isin(ids)).select("lang", "doc_id", F.left(normalised(F.col("text")), F.lit(per_doc)))
    samples: dict[str, str] = {}
    for lang, _, text in sorted(texts.collect()):
        samples[lang] = (samples.get(lang, "") + " " + text)[:SAMPLE_CHARS]
    return Model(samples)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred and score: how much fewer phrases the winner needs than the runner-up, from 0 to 1."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: list[str]) -> tuple[list[str], list[float]]:
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        full = [i for i, text in enumerate(texts) if text] if shared.value.languages else []
        if full:
            phrases = shared.value.phrases([texts[i] for i in full])
            best = phrases.argmin(axis=1)
            ranked = np.sort(phrases, axis=1)
            next_best = ranked[:, 1] if phrases.shape[1] > 1 else 2 * ranked[:, 0]
            for i, k, margin in zip(full, best, 1 - ranked[:, 0] / next_best, strict=True):
                names[i], scores[i] = shared.value.languages[k], float(margin)
        return names, scores

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = judge(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    # marks alone, such as those of an emoji, are no text
    letters = F.when(whole_text().rlike(r"\p{L}"), normalised(whole_text())).otherwise("")
    rows = docs.select("doc_id", letters.alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def identify_held_out(docs: DataFrame, folds: int = 4, held_out_fold: int = 2) -> DataFrame:
    """Predict the language of every document with a model that never saw the held-out fold."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out_fold
    model = learn(docs.where(~held_out))
    found = identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
