"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

1. A text becomes its runs of ``SHINGLE`` words.  A shingle that occurs n times counts n times, and weighs less the
   more documents hold it, so that shared boilerplate does not make texts alike.
2. Improved consistent weighted sampling draws ``SAMPLES`` shingles per text; two texts agree on each draw with a
   probability equal to their weighted Jaccard similarity.  Draws are banded, and texts that agree on a whole band
   are compared.
3. In each band group, every text is compared with the group's hub, the member that shares groups with the most texts,
   and then with a second one.  Texts of groups that are not all linked by then are compared with every other such text
   that can be similar; their rarest shingles tell which ones can, without losing any.
4. A pair whose weighted or plain Jaccard similarity reaches ``SIMILARITY`` is linked; classes are the connected
   components.

Exact copies share one node, so a group of copies costs no more than one text.  No group is ever gathered in a
task, and no pairs within a group are listed beyond the comparisons above.

Null texts count as empty, texts of one to four words are one shingle, and texts without words are only grouped with
exact copies.  Rows that share a doc_id should not occur; they are treated as one document per row with that id.
Extra columns are ignored by ``near_duplicate_classes`` and kept by ``drop_near_duplicates``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodwise.llm.common import let, summed_over_tasks, whole_text, window_hashes, words
from periodwise.operators.graphs import component_roots, join_per_key, stored
from periodwise.session import ship_package

SHINGLE = 5
SIMILARITY = 0.8
SAMPLES = 64
#: groups of texts to compare agree on BAND of the samples; each of the BANDS bands looks at others.  A pair that agrees
#: on two thirds of the samples, as one of plain similarity 0.8 with very common shingles does, shares a band in 99 % of cases
BANDS, BAND = 28, 4
#: counters of the document-frequency table; unrelated shingles that share one only add a fraction of a thousandth
COUNTERS = 1 << 18
#: a shingle in this share of all documents or less has full weight, one in all documents has LEAST_WEIGHT
RARE_SHARE, LEAST_WEIGHT = 0.01, 0.5
WEIGHT_STEPS = 8
#: distinct random draws per sample; ties between shingles are broken by their hashes
DRAWS = 1 << 16
ELEMENTS_AT_ONCE = 1 << 21
#: hubs that the texts of a group are compared with before the pairs left are looked up by their shingles
HUBS = 2
#: more than sums of single-precision weights can be off
ROUNDING = 0.01


def shingle_table(docs: DataFrame) -> DataFrame:
    """doc_id, a digest of the whole text, and the 32-bit hashes of its shingles."""
    text = whole_text()
    hashes = let(
        words(text),
        lambda w: F.when((F.size(w) > 0) & (F.size(w) < SHINGLE), F.array(F.xxhash64(w))).otherwise(window_hashes(w, SHINGLE)),
    )
    # the low 32 bits, as a signed integer
    low = F.transform(hashes, lambda h: (F.shiftright(F.shiftleft(h, 32), 32)).cast("int"))
    return docs.select("doc_id", F.md5(text).alias("digest"), low.alias("shingles"))


def _elements(shingles: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, shingle and element of every distinct (shingle, number of its occurrence) of each row, in order.

    With these, shingles that occur several times compare as sets do.
    """
    rows = np.repeat(np.arange(len(shingles)), np.diff(shingles.offsets.to_numpy()))
    values = shingles.flatten().to_numpy(zero_copy_only=False).view(np.uint32)
    keys = np.sort(rows.astype(np.uint64) << np.uint64(32) | values)
    at = np.arange(len(keys))
    first = np.maximum.accumulate(np.where(np.r_[True, keys[1:] != keys[:-1]], at, 0)) if len(keys) else at
    occurrence = (at - first).astype(np.uint64)
    shingle = keys & np.uint64(0xFFFFFFFF)
    element = (shingle + (occurrence << np.uint64(32)) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    element ^= element >> np.uint64(29)
    return (keys >> np.uint64(32)).astype(np.int64), shingle.astype(np.int64), element


def _in_parts(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with a bounded number of shingles, or one row."""
    ends = np.cumsum(np.diff(batch[column].offsets.to_numpy()))
    start = 0
    while start < len(batch):
        done = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, done + ELEMENTS_AT_ONCE, side="right")), start + 1)
        yield batch.slice(start, stop - start)
        start = stop


def document_frequencies(table: DataFrame) -> np.ndarray:
    """How many documents hold a shingle of each counter, over all documents; fixed in size."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in _in_parts(batch, "shingles"):
                rows, shingle, _ = _elements(part["shingles"])
                once = np.r_[True, (rows[1:] != rows[:-1]) | (shingle[1:] != shingle[:-1])] if len(rows) else []
                total += np.bincount(shingle[once] % COUNTERS, minlength=COUNTERS)
        return total

    found = summed_over_tasks(table.select("shingles"), count)
    return found if len(found) else np.zeros(COUNTERS)


def weight_levels(frequencies: np.ndarray, n_docs: int) -> np.ndarray:
    """The weight step, from 0 to WEIGHT_STEPS - 1, of each counter: falling with the logarithm of its frequency."""
    share = np.clip(frequencies / max(n_docs, 1), RARE_SHARE, 1)
    return np.round(np.log(share) / np.log(RARE_SHARE) * (WEIGHT_STEPS - 1)).astype(np.uint8)


WEIGHTS = np.linspace(LEAST_WEIGHT, 1, WEIGHT_STEPS)


def _draw_table() -> np.ndarray:
    """[weight step, draw]: the order in which shingles are drawn, and a mark of the quantised weight.

    Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (ICDM 2010).
    """
    random = np.random.default_rng(5)
    r, c = random.gamma(2, 1, (2, DRAWS))
    beta = random.random(DRAWS)
    t = np.floor(np.log(WEIGHTS)[:, None] / r + beta)
    order = np.log(c) - r * (t - beta) - r
    rank = np.searchsorted(np.unique(order), order).astype(np.uint64)
    mark = (t.astype(np.int64) * 0x9E3779B1 & 0xFFFFFFFF).astype(np.uint64)
    return rank << np.uint64(32) | mark


def _signatures(rows: np.ndarray, element: np.ndarray, level: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """[row with shingles, sample]: the shingle drawn by each sample."""
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    base, name = level.astype(np.int64) * DRAWS, element & np.uint64(0xFFFFFFFF)
    odd = np.random.default_rng(7).integers(0, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
    found = np.empty((len(starts), SAMPLES), np.int32)
    flat = draws.ravel()
    for k in range(SAMPLES):
        drawn = flat[base + ((element * odd[k]) >> np.uint64(48)).astype(np.int64)] ^ name
        found[:, k] = np.minimum.reduceat(drawn, starts).astype(np.uint32).view(np.int32)
    return found


def sample_table(table: DataFrame, levels) -> DataFrame:
    """doc_id, digest and samples of every document that has words."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = _draw_table()
        for batch in batches:
            for part in _in_parts(batch, "shingles"):
                rows, shingle, element = _elements(part["shingles"])
                if len(rows):
                    found = _signatures(rows, element, levels.value[shingle % COUNTERS], draws)
                    samples = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * SAMPLES, found.ravel())
                    kept = part.take(pa.array(np.unique(rows)))
                    yield pa.RecordBatch.from_arrays([kept["doc_id"], kept["digest"], samples], ["doc_id", "digest", "samples"])

    return table.mapInArrow(draw, "doc_id bigint, digest string, samples array<int>")


def similar_pairs(pairs: DataFrame, table: DataFrame, levels) -> DataFrame:
    """The pairs (a, b) of documents whose similarity is high enough."""
    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"))
    both = (
        sides.join(table.select("doc_id", "shingles"), "doc_id")
        .groupBy("a", "b")
        .agg(F.min_by("shingles", "doc_id").alias("s"), F.max_by("shingles", "doc_id").alias("t"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for row in range(len(batch)):
                (_, s, x), (_, t, y) = (_elements(batch.slice(row, 1)[side]) for side in ("s", "t"))
                element, at = np.unique(np.concatenate([x, y]), return_index=True)
                weight = WEIGHTS[levels.value[np.concatenate([s, t])[at] % COUNTERS]]
                shared = np.isin(element, x) & np.isin(element, y)
                alike.append(max(shared.mean(), weight[shared].sum() / weight.sum()) >= SIMILARITY - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return both.mapInArrow(compare, "a bigint, b bigint")


def _bands() -> list[Column]:
    # every permutation of the samples is cut into bands, so that all samples are used equally often
    choice = np.random.default_rng(11)
    orders = [choice.permutation(SAMPLES).reshape(-1, BAND) for _ in range(-(-BANDS * BAND // SAMPLES))]
    picks = np.concatenate(orders)[:BANDS].tolist()
    return [F.xxhash64(F.lit(i), *[F.get("samples", k) for k in pick]) for i, pick in enumerate(picks)]


def _unlinked(members: DataFrame) -> DataFrame:
    """(band, n, low, high): the groups whose texts are not all in one part, their sizes and two texts of different parts."""
    text = F.struct("part", "node")
    groups = members.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min(text).alias("low"), F.max(text).alias("high"))
    # written first, so that a large group is split when it is joined to its one row
    return stored(groups.where("low.part != high.part"), "band-groups")


def _grouped(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(band, n, node, part) for the texts of the given groups; groups of two are known from their own row."""
    pairs = groups.where("n = 2").select("band", "n", F.explode(F.array("low", "high")).alias("t"))
    larger = members.join(groups.where("n > 2").select("band", "n"), "band")
    return pairs.select("band", "n", "t.node", "t.part").unionByName(larger.select("band", "n", "node", "part"))


def _hubs(members: DataFrame) -> DataFrame:
    """(band, hub, hub_part, reach): the text of each group that shares groups with the most texts.

    Of many copies of one text, only the original may be similar to all others; it also shares groups with the most.
    """
    reach = members.groupBy("node").agg(F.sum("n").alias("reach"))
    order = F.struct("reach", F.xxhash64("node"), "node")
    hubs = members.join(reach, "node").groupBy("band").agg(F.max_by(F.struct("node", "part", "reach"), order).alias("h"))
    return stored(hubs.select("band", F.col("h.node").alias("hub"), F.col("h.part").alias("hub_part"), "h.reach"), "band-hubs")


def _links(samples: DataFrame, table: DataFrame, levels, frequencies) -> DataFrame:
    """Pairs of similar texts that connect all similar texts that share a group."""
    # texts that carry the same part are known to be linked with each other
    members = samples.select("node", F.col("node").alias("part"), F.explode(F.array(*_bands())).alias("band"))
    links, grouped = [], None
    for _ in range(HUBS):
        members = stored(_grouped(members, _unlinked(members)), "band-members")
        if grouped is None:
            # only texts that share a group are looked at again
            some = members.select(F.col("node").alias("doc_id")).distinct()
            grouped = stored(table.select("doc_id", "shingles").join(some, "doc_id", "left_semi"), "grouped-texts")
        hubs = _hubs(members)
        met = stored(members.drop("n").join(hubs, "band").where("part != hub_part"), "band-pairs")
        pairs = met.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
        found = stored(similar_pairs(pairs, grouped, levels), "similar-pairs")
        links.append(found)
        # a linked text joins the part of its furthest-reaching hub in all of its groups, not only where they met
        alike = met.join(found, (F.least("node", "hub") == found["a"]) & (F.greatest("node", "hub") == found["b"]), "left_semi")
        joined = stored(alike.groupBy("node").agg(F.max_by("hub_part", F.struct("reach", "hub")).alias("joined")), "joined-parts")
        # a hub has met its whole group, which goes on without it
        rest = members.join(hubs.select("band", F.col("hub").alias("node")), ["band", "node"], "left_anti").join(joined, "node", "left")
        members = rest.select("band", "node", F.coalesce("joined", "part").alias("part"))
    parts = stored(_grouped(members, _unlinked(members)).select("node", "part").distinct(), "text-parts")
    left = stored(_sharing_rare_shingles(parts, grouped, levels, frequencies), "left-pairs")
    links.append(stored(similar_pairs(left, grouped, levels), "similar-pairs"))
    return reduce(DataFrame.unionByName, links)


def _sharing_rare_shingles(parts: DataFrame, table: DataFrame, levels, frequencies) -> DataFrame:
    """Every pair (a, b) of texts in different parts that can be similar.

    All shingles are put into one order, rare ones first.  What two texts share begins with their first common shingle, so
    what either has from there on must be enough for the similarity asked for (Xiao et al., "Efficient Similarity Joins for
    Near Duplicate Detection", WWW 2008).  A text is thus looked up by its rarest shingles only, and no similar pair is lost.
    """

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _in_parts(batch, "shingles"):
                rows, shingle, element = _elements(part["shingles"])
                if not len(rows):
                    continue
                counter = shingle % COUNTERS
                order = np.lexsort((element, frequencies.value[counter], rows))
                element, counter = element[order], counter[order]
                starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
                sizes = np.diff(np.r_[starts, len(rows)])
                fields, enough = [], np.zeros(len(rows), bool)
                for weight in (np.ones(len(rows)), WEIGHTS[levels.value[counter]]):
                    total = np.repeat(np.add.reduceat(weight, starts), sizes)
                    before = np.cumsum(weight) - weight
                    rest = total - (before - np.repeat(before[starts], sizes))
                    enough |= rest >= SIMILARITY * total - ROUNDING
                    fields += [total, rest]
                # a shingle counted once is in no other text
                at = np.flatnonzero(enough & (frequencies.value[counter] > 1))
                kept = part.take(pa.array(rows[at]))
                columns = [pa.array(element[at].view(np.int64)), kept["node"], kept["part"], *(pa.array(f[at].astype(np.float32)) for f in fields)]
                yield pa.RecordBatch.from_arrays(columns, ["element", "node", "part", "size", "size_left", "weight", "weight_left"])

    texts = table.join(parts, table["doc_id"] == parts["node"]).select("node", "part", "shingles")
    schema = "element bigint, node bigint, part bigint, size float, size_left float, weight float, weight_left float"
    first = texts.mapInArrow(first_shingles, schema).repartition("element")
    a, b = first.alias("a"), first.alias("b")

    def can_be_shared(what: str) -> Column:
        least = SIMILARITY / (1 + SIMILARITY) * (F.col(f"a.{what}") + F.col(f"b.{what}")) - ROUNDING
        return F.least(f"a.{what}_left", f"b.{what}_left") >= least

    similar = (can_be_shared("size") | can_be_shared("weight")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.part") != F.col("b.part"))
    pairs = a.join(b, (F.col("a.element") == F.col("b.element")) & similar)
    return pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest doc_id of its class, for each row of ``docs``."""
    spark = docs.sparkSession
    ship_package(spark)
    table = stored(shingle_table(docs), "shingles")
    frequencies = document_frequencies(table)
    levels = spark.sparkContext.broadcast(weight_levels(frequencies, table.count()))
    counts = spark.sparkContext.broadcast(frequencies)
    texts = table.groupBy("digest").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    texts = stored(texts, "distinct-texts")
    drawn = sample_table(table, levels).withColumnRenamed("doc_id", "node")
    samples = stored(drawn.join(texts.select("node"), "node", "left_semi").select("node", "samples"), "samples")
    links = _links(samples, table, levels, counts)
    classes = texts.join(component_roots(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    # only copies and linked texts need a look-up; all others are their own class
    known = stored(classes.where("copies > 1 OR component != node").select("digest", "component"), "text-classes")
    found = join_per_key(table.select("doc_id", "digest"), known, "digest")
    return found.select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that have an earlier near duplicate."""
    dropped = stored(near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id"), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
