"""Mix sources to target sizes by entropy balancing.

Each document gets a rate between 0 and ``MAX_COPIES``: the rates closest to one copy each, in entropy, under which
every source yields its target number of words.  The solution tilts a document's rate exponentially by its words
relative to its cost in entropy; one multiplier per source solves the convex dual and is found by Newton steps.  A
document's cost grows with its length, so that long texts are not crowded out of a source that must shrink.

The tilt depends on a text's size alone, in ``LEVELS`` steps.  Each source is therefore first summed into at most
that many cells, and the Newton steps run for all sources in parallel on these sums.  Rates then become whole
copies: a document rounds up when its hash lies below its source's threshold, which is set on the words really
taken, so that a source ends within about one document of its target.  Equal inputs give equal copies.

Null texts count as empty; null sources form one source.  Empty documents and empty sources take nothing, an empty
table gives an empty mix.  Repeated rows are rounded alike.  A source may hold most rows: its documents are summed
before they are shuffled and joined in pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodwise.llm.common import whole_text, words
from periodwise.operators.graphs import join_per_key, stored
from periodwise.session import ship_package

MAX_COPIES = 2
LEVELS = 64
#: a text of this many words costs twice its length in entropy
TYPICAL_WORDS = 500
#: steps in which the share of rounded-up documents of a source is set
ROUNDING_BINS = 4096
#: sources up to which their table is small enough to broadcast (some 50 bytes each)
BROADCAST_SOURCES = 100_000


def _level(size: Column) -> Column:
    """Words per unit of entropy, from 0 for empty to LEVELS for very long texts."""
    return F.ceil(LEVELS * size / (size + TYPICAL_WORDS)).cast("int")


def _rate(level: Column, multiplier: Column) -> Column:
    return MAX_COPIES / (1 + F.exp(-multiplier * level / LEVELS))


def _place(key: Column, rate: Column) -> Column:
    """The bin in which a document turns from its rate rounded down to rounded up; half of the bins lie below 0."""
    draw = F.pmod(F.xxhash64(key.cast("string"), F.lit("mix")), F.lit(1 << 20)) / (1 << 20)
    return F.floor((draw - rate + F.floor(rate)) * ROUNDING_BINS).cast("int")


def balanced_targets(sizes: DataFrame, weights: list[float], share: float) -> DataFrame:
    """Add ``target`` to (source, source_size): ``share`` of all words, dealt by weight, at most MAX_COPIES per source.

    Sources take the weights in turn, by code point with null last.  What exceeds a source's limit is dealt again to
    the others.  The work is on one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    limit = MAX_COPIES * F.col("source_size")
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn))
    # by rising limit per weight, a source is full while its limit lies below its part of what is left
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    per_weight = left / F.sum("weight").over(after)
    dealt = weighed.withColumn("limit", limit.cast("double")).withColumn("per_weight", per_weight)
    open_part = F.max(F.when(F.col("per_weight") * F.col("weight") <= F.col("limit"), F.col("per_weight"))).over(everything)
    target = F.least("limit", F.coalesce(open_part * F.col("weight"), F.col("limit")))
    return dealt.select("source", "source_size", target.alias("target"))


def solve_multipliers(words_per_level: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Newton's method on the dual of every source at once, kept inside a shrinking bracket.

    ``words_per_level`` is [source, level]; the result is the multiplier at which each source yields its target.
    """
    levels = np.arange(words_per_level.shape[1]) / LEVELS
    low, high = np.full(len(targets), -1e4), np.full(len(targets), 1e4)
    at = np.zeros(len(targets))
    for _ in range(100):
        rate = MAX_COPIES / (1 + np.exp(-np.clip(at[:, None] * levels, -700, 700)))
        excess = (words_per_level * rate).sum(axis=1) - targets
        slope = (words_per_level * levels * rate * (1 - rate / MAX_COPIES)).sum(axis=1)
        if np.all(np.abs(excess) <= 1e-9 * np.maximum(targets, 1)):
            break
        low, high = np.where(excess < 0, at, low), np.where(excess > 0, at, high)
        step = at - excess / np.maximum(slope, 1e-300)
        at = np.where((step > low) & (step < high), step, (low + high) / 2)
    return at


def _multipliers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        cells = np.zeros((len(batch), LEVELS + 1))
        for row, per_level in enumerate(batch["cells"]):
            for cell in per_level:
                cells[row, cell["level"]] = cell["words"]
        yield batch[["source", "source_size", "target"]].assign(multiplier=solve_multipliers(cells, batch["target"].to_numpy()))


def _with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join rows to the plan of their source without gathering a large source in one task."""
    plan = per_source.withColumnRenamed("source", "_source")
    if per_source.count() <= BROADCAST_SOURCES:
        return rows.join(F.broadcast(plan), rows["source"].eqNullSafe(plan["_source"])).drop("_source")
    return join_per_key(rows, per_source, "source", "inner")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def plan_mix(docs: DataFrame, weights: list[float], share: float) -> tuple[DataFrame, DataFrame]:
    """The sized documents (doc_id, source, size) and one row per source with ``plan``.

    ``plan`` holds source_size, target, multiplier and ``threshold``, the bin below which documents round up.
    """
    ship_package(docs.sparkSession)
    sized = stored(docs.select("doc_id", F.col("source").cast("string"), word_count(whole_text()).alias("size")), "mix-sizes")
    cells = sized.groupBy("source", _level(F.col("size")).alias("level")).agg(F.sum("size").alias("words"))
    per_level = F.collect_list(F.struct("level", F.col("words").cast("double").alias("words")))
    sums = stored(cells.groupBy("source").agg(F.sum("words").alias("source_size"), per_level.alias("cells")), "mix-sources")
    targets = balanced_targets(sums.select("source", "source_size"), weights, share)
    sums = sums.select(F.col("source").alias("s"), "cells")
    solved = stored(
        targets.join(sums, F.col("source").eqNullSafe(F.col("s"))).mapInPandas(
            _multipliers, "source string, source_size bigint, target double, multiplier double"
        ),
        "mix-rates",
    )

    rate = _rate(_level(F.col("size")), F.col("multiplier"))
    per_bin = (
        _with_source(sized, solved)
        .groupBy("source", "target", _place(F.col("doc_id"), rate).alias("bin"))
        .agg(F.sum(F.col("size") * F.floor(rate)).alias("sure"), F.sum("size").alias("more"))
    )
    # at most 2 * ROUNDING_BINS rows per source from here on
    source = Window.partitionBy("source")
    taken = F.sum("sure").over(source) + F.sum("more").over(source.orderBy("bin"))
    ends = per_bin.select("source", (F.col("bin") + 1).alias("bin"), F.abs(taken - F.col("target")).alias("off"))
    none = per_bin.groupBy("source", "target").agg(F.sum("sure").alias("sure")).select(
        "source", F.lit(-ROUNDING_BINS).alias("bin"), F.abs(F.col("sure") - F.col("target")).alias("off")
    )
    thresholds = ends.unionByName(none).groupBy(F.col("source").alias("s")).agg(
        F.min_by("bin", F.struct("off", "bin")).alias("threshold")
    )
    plan = solved.join(thresholds, F.col("source").eqNullSafe(F.col("s")))
    return sized, stored(
        plan.select("source", F.struct("source_size", "target", "multiplier", "threshold").alias("plan")), "mix-plan"
    )


def copies(key: Column, size: Column, plan: Column) -> Column:
    """How often the mix takes a document."""
    rate = _rate(_level(size), plan["multiplier"])
    up = (_place(key, rate) < plan["threshold"]).cast("int")
    return F.when(size > 0, F.least(F.floor(rate) + up, F.lit(MAX_COPIES))).otherwise(F.lit(0)).cast("int")


def mix_sizes(docs: DataFrame, weights: list[float], share: float) -> DataFrame:
    """doc_id, size, source_size, target and the words taken, for each row of ``docs``."""
    sized, plan = plan_mix(docs, weights, share)
    taken = F.col("size") * copies(F.col("doc_id"), F.col("size"), F.col("plan"))
    return _with_source(sized, plan).select("doc_id", "size", "plan.source_size", "plan.target", taken.alias("taken"))


def mix_documents(docs: DataFrame, weights: list[float], share: float) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with all its columns."""
    _, plan = plan_mix(docs, weights, share)
    whole = F.struct(*docs.columns)
    rows = docs.select("doc_id", "source", word_count(whole_text()).alias("size"), whole.alias("row"))
    times = copies(F.col("doc_id"), F.col("size"), F.col("plan"))
    # the documents' own columns stay inside a struct, where no name can clash
    return _with_source(rows, plan).select("row", F.explode(F.array_repeat(F.lit(1), times))).select("row.*")
