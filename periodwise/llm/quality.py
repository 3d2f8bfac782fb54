"""Quality rules whose cutoffs are chosen on labelled documents with a guaranteed false-rejection rate.

Two fixed rules always hold: a text needs ``MIN_WORDS`` words, and at most a fifth of its words may lie in
repeated five-word windows.  Beyond them, each ``Rule`` rejects texts whose signal exceeds a cutoff.  Cutoffs
are tested from the loosest to the strictest on the documents labelled good: a cutoff passes while the exact
binomial test shows that at most its share of ``max_false_rejection`` of the good texts would go, at
``confidence`` corrected for the number of rules and strata.  Testing stops at the first failure, so every
passing cutoff keeps the guarantee at once, and the one that removes most bad texts for few good ones is used.
Strata are bands of text length, since shares scatter more in short texts.

Everything is built-in column expressions; only the table of at most rules x strata cutoffs reaches the driver.

Null texts count as empty (no words, so rejected).  Null or unknown labels are ignored.  With no or too few
labels no cutoff passes and only the fixed rules apply.  Repeated rows are judged alike; extra columns stay.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodwise.llm.common import let, whole_text, window_hashes, words
from periodwise.operators.graphs import stored

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
#: lower bounds, in words, of the length bands that form the strata
BANDS = (0, 100, 1000)
#: good texts that one bad text removed may cost when a cutoff is picked among the passing ones
GOOD_PER_BAD = 0.05


@dataclass(frozen=True)
class Rule:
    name: str
    signal: Callable[[Column], Column]  #: from the statistics of a text to a number, high for bad texts
    cutoffs: tuple[float, ...]  #: loosest first


def _share(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda s: s[part] / F.greatest(s[whole], F.lit(1))


RULES = (
    Rule("symbols", _share("n_symbols", "word_chars"), (0.5, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02)),
    Rule("repeated_lines", _share("n_dup_lines", "n_lines"), (0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1)),
    Rule("repeated_words", _share("n_repeat_words", "n_words"), (0.18, 0.15, 0.12, 0.1, 0.07, 0.05)),
    Rule("capitals", _share("n_capitals", "word_chars"), (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15)),
)


def _repeated_words(w: Column) -> Column:
    """How many words lie in windows that occur at least twice; each word counts once."""

    def covered(hashes: Column) -> Column:
        in_order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(
            in_order,
            lambda s: F.sort_array(
                F.transform(
                    F.filter(
                        s,
                        lambda x, i: F.get(s, i - 1)["h"].eqNullSafe(x["h"]) | F.get(s, i + 1)["h"].eqNullSafe(x["h"]),
                    ),
                    lambda x: x["i"],
                )
            ),
        )
        first = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            starts,
            first,
            lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"],
        )

    return let(
        window_hashes(w, WINDOW),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)),
    )


def text_statistics(text: Column) -> Column:
    """A struct of counts over one whole text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(w: Column, rows: Column) -> Column:
        joined = F.array_join(w, "")
        fields = {
            "n_words": F.size(w),
            "word_chars": F.length(joined),
            "n_symbols": F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", "")),
            "n_dup_lines": F.size(rows) - F.size(F.array_distinct(rows)),
            "n_repeat_words": _repeated_words(w),
            "n_lines": F.size(rows),
            "n_capitals": F.length(joined) - F.length(F.regexp_replace(joined, r"\p{Lu}+", "")),
        }
        return F.struct(*[c.cast("bigint").alias(name) for name, c in fields.items()])

    return let(words(text), lambda w: let(lines, lambda rows: counts(w, rows)))


def fails_fixed_rules(s: Column) -> Column:
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])


def _stratum(s: Column) -> Column:
    return reduce(lambda a, b: a + b, [(s["n_words"] >= low).cast("int") for low in BANDS[1:]])


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly in logarithms."""
    start = F.struct((n * math.log1p(-p)).cast("double").alias("term"), F.lit(0.0).alias("total"))
    odds = math.log(p) - math.log1p(-p)
    return F.aggregate(
        F.sequence(F.lit(0).cast("bigint"), k.cast("bigint")),
        start,
        lambda a, i: F.struct(
            (a["term"] + F.log(F.greatest(n - i, F.lit(1)) / (i + 1)) + F.lit(odds)).alias("term"),
            (a["total"] + F.exp(a["term"])).alias("total"),
        ),
        lambda a: F.least(a["total"], F.lit(1.0)),
    )


def choose_cutoffs(
    labelled: DataFrame, rules: tuple[Rule, ...] = RULES, max_false_rejection: float = 0.02, confidence: float = 0.95
) -> dict[tuple[int, str], float]:
    """(stratum, rule) -> cutoff, from rows with ``s`` (text statistics) and ``quality`` (1 good, 0 bad).

    Each rule gets an equal part of ``max_false_rejection``, so the rules together stay below it.
    """
    share = max_false_rejection / len(rules)
    level = (1 - confidence) / (len(rules) * len(BANDS))
    tests = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(step).alias("step"),
            F.lit(cutoff).alias("cutoff"),
            (rule.signal(F.col("s")) > cutoff).alias("over"),
        )
        for rule in rules
        for step, cutoff in enumerate(rule.cutoffs)
    ]
    good, over = F.col("quality") == 1, F.col("t.over")
    counts = (
        labelled.where(F.col("quality").isin(0, 1) & ~fails_fixed_rules(F.col("s")))
        .select("quality", _stratum(F.col("s")).alias("stratum"), F.explode(F.array(*tests)).alias("t"))
        .groupBy("stratum", "t.rule", "t.step", "t.cutoff")
        .agg(
            F.count_if(good).alias("n"),
            F.count_if(good & over).alias("k"),
            F.count_if(~good & over).alias("bad"),
        )
    )
    # above its mean the distribution function exceeds any useful level: no sum is needed there
    passes = F.when(F.col("k") > F.col("n") * share, F.lit(False)).otherwise(
        binomial_cdf(F.col("k"), F.col("n"), share) <= level
    )
    in_turn = Window.partitionBy("stratum", "rule").orderBy("step")
    gain = F.col("bad") * GOOD_PER_BAD - F.col("k")
    best = (
        counts.withColumn("passes", F.min(passes).over(in_turn))
        .where(F.col("passes") & (gain > 0))
        .groupBy("stratum", "rule")
        .agg(F.max_by("cutoff", F.struct(gain, "cutoff")).alias("cutoff"))
    )
    return {(r.stratum, r.rule): r.cutoff for r in best.collect()}


def fails_cutoffs(s: Column, cutoffs: dict[tuple[int, str], float], rules: tuple[Rule, ...] = RULES) -> Column:
    signals = {rule.name: rule.signal for rule in rules}
    hits = [(_stratum(s) == stratum) & (signals[rule](s) > cut) for (stratum, rule), cut in sorted(cutoffs.items())]
    return reduce(lambda a, b: a | b, hits, F.lit(False))


def _measure(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[tuple[int, str], float]]:
    stats = stored(docs.select("doc_id", text_statistics(whole_text()).alias("s")), "text-statistics")
    return stats, choose_cutoffs(stats.join(labels.select("doc_id", "quality"), "doc_id"))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict per document: one narrow row for each row of ``docs``.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality.  Texts are read once.
    """
    stats, cutoffs = _measure(docs, labels)
    failed = fails_fixed_rules(F.col("s"))
    counts = [F.col("s")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    kept = ~failed & ~fails_cutoffs(F.col("s"), cutoffs)
    return stats.select("doc_id", *counts, failed.alias("base_failed"), kept.alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.

    Texts are measured again while they are filtered: that costs less than joining them to their verdicts.
    """
    _, cutoffs = _measure(docs, labels)
    return docs.where(let(text_statistics(whole_text()), lambda s: ~fails_fixed_rules(s) & ~fails_cutoffs(s, cutoffs)))
