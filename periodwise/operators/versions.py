"""Every version of the statement documents over time: which figure was the current one when, and what a version brought.

Versions are the stored document at ``modified_at`` and every successful fetch at ``requested_at``.  Only versions that hold
figures count, and of those with equal times only the one an upsert would keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodwise.functions.names import object_key
from periodwise.operators.documents import SECTIONS, document_blocks
from periodwise.operators.fetch_log import is_success
from periodwise.operators.graphs import stored

VERSION = ("ticker", "at", "request_id")
#: versions of a document that are compared within one row
TOGETHER = 16
FIGURE = ("ticker", "frequency", "section", "fiscal_year", "metric")


def version_blocks(store: DataFrame, fetches: DataFrame) -> DataFrame:
    """Stored blocks (see ``document_blocks``) of every version, with its time ``at`` and its request, each body parsed once."""
    kept = store.select("object_key", "body", F.col("modified_at").alias("at"), F.lit(None).cast("bigint").alias("request_id"))
    fetched = fetches.where(is_success()).select(
        object_key(F.col("ticker")).alias("object_key"), "body", F.col("requested_at").alias("at"), F.col("request_id").cast("bigint")
    )
    return stored(document_blocks(kept.unionByName(fetched), "at", "request_id"), "version_blocks")


def _holds_figures() -> Column:
    return (F.size("fiscal_year") > 0) & F.greatest(*[F.coalesce(F.size(F.map_keys(s)), F.lit(0)) > 0 for s in SECTIONS])


def counted_versions(blocks: DataFrame) -> DataFrame:
    """ticker, at, request_id, number in the ticker's order and time of the next one, for versions that count."""
    usable = blocks.where(_holds_figures()).groupBy("ticker", "at").agg(F.max(F.struct("request_id")).alias("r"))
    # one narrow row per version; figures are never brought together by ticker
    order = Window.partitionBy("ticker").orderBy("at")
    return usable.select(
        "ticker", "at", "r.request_id", F.row_number().over(order).alias("number"), F.lead("at").over(order).alias("next_at")
    )


def _versions_together(blocks: DataFrame) -> DataFrame:
    """ticker, frequency, ``many`` and up to TOGETHER counted versions ``v`` in order, as they are stored: no figure has a row yet."""
    versions = counted_versions(blocks).withColumnRenamed("request_id", "counted")
    last = versions.groupBy("ticker").agg((F.max("number") > TOGETHER).alias("many"))
    counted = blocks.join(versions.join(last, "ticker"), ["ticker", "at"]).where(F.col("request_id").eqNullSafe(F.col("counted")))
    # labels that stand twice in the frequency name no period
    labels = F.transform("fiscal_year", lambda x: F.when(F.size(F.filter("fiscal_year", lambda y: y == x)) == 1, x))
    version = F.struct("number", "at", "next_at", labels.alias("labels"), *SECTIONS)
    group = F.floor((F.col("number") - 1) / TOGETHER).alias("group")
    groups = counted.groupBy("ticker", "frequency", "many", group).agg(F.collect_list(version).alias("v"))
    in_order = F.array_sort("v", lambda a, b: (a["number"] - b["number"]).cast("int"))
    groups = groups.select("ticker", "frequency", "many", _once(in_order).alias("v"))
    # a version logged twice stands there twice
    repeated = lambda v, i: (i > 0) & (v["number"] == F.get("v", i - 1)["number"])
    return groups.select("ticker", "frequency", "many", _once(F.filter("v", lambda v, i: ~F.coalesce(repeated(v, i), F.lit(False)))).alias("v"))


def _once(value: Column) -> Column:
    """The value from a generator, so that later steps do not compute it again."""
    return F.explode(F.array(value))


def _runs(groups: DataFrame) -> DataFrame:
    """Runs of equal values within each row's versions: the figure, its value, and the first and last version of the run."""
    none = F.array().cast("array<string>")

    def of_section(name: str) -> Column:
        metrics = F.flatten(F.transform("v", lambda v: F.coalesce(F.map_keys(v[name]), none)))
        maps = F.transform("v", lambda v: v[name])
        return F.struct(F.lit(name).alias("section"), F.array_distinct(metrics).alias("metrics"), maps.alias("maps"))

    periods = F.array_compact(F.array_distinct(F.flatten(F.transform("v", lambda v: v["labels"]))))
    rows = groups.select("ticker", "frequency", "v", _once(periods).alias("periods"))
    rows = rows.select("*", F.explode(F.array(*map(of_section, SECTIONS))).alias("s")).select("*", F.explode("s.metrics").alias("metric"))

    def of_metric(v: Column, i: Column) -> Column:
        metrics = F.get("s.maps", i)
        held = F.coalesce(F.map_contains_key(metrics, F.col("metric")), F.lit(False))
        return F.struct(v["number"].alias("number"), v["at"].alias("at"), v["next_at"].alias("next_at"), F.when(held, v["labels"]).alias("labels"),
                        F.try_element_at(metrics, F.col("metric")).alias("values"))

    rows = rows.select("ticker", "frequency", "s.section", "metric", "periods", _once(F.transform("v", of_metric)).alias("v"))
    rows = rows.select("ticker", "frequency", "section", "metric", "v", F.explode("periods").alias("fiscal_year"))

    def of_period(v: Column) -> Column:
        place = F.coalesce(F.array_position(v["labels"], F.col("fiscal_year")), F.lit(0)).cast("int")
        value = F.when(place > 0, F.get(v["values"], place - 1))
        return F.struct(v["number"].alias("number"), v["at"].alias("at"), v["next_at"].alias("next_at"), (place > 0).alias("held"), value.alias("value"))

    rows = rows.select(*FIGURE, _once(F.transform("v", of_period)).alias("v"))
    same = lambda v, w: (v["held"] == w["held"]) & v["value"].eqNullSafe(w["value"])
    starts = F.filter(F.sequence(F.lit(0), F.size("v") - 1), lambda i: (i == 0) | ~same(F.get("v", i), F.get("v", F.greatest(i - 1, F.lit(0)))))
    rows = rows.select(*FIGURE, "v", _once(starts).alias("starts"))
    run = F.transform(
        "starts",
        lambda i, k: F.struct(F.get("v", i).alias("first"), F.get("v", F.coalesce(F.get("starts", k + 1), F.size("v")) - 1).alias("last")),
    )
    return rows.select(*FIGURE, F.explode(run).alias("run")).where("run.first.held").select(*FIGURE, "run.first.value", "run.first", "run.last")


def statement_history(blocks: DataFrame) -> DataFrame:
    """Each figure's values with the time span in which they were the current ones.

    One row per longest run of consecutive versions that hold the figure with the same value; ``valid_to`` is the time of
    the version that ended the run, NULL while it lasts.  Documents are brought together as they are stored, and only
    figures of tickers with very many versions are brought together one by one.
    """
    groups = _versions_together(blocks)
    columns = [*FIGURE, "value", F.col("first.at").alias("valid_from"), F.col("last.next_at").alias("valid_to")]
    runs = _runs(groups.where("many"))
    along = Window.partitionBy(*FIGURE).orderBy("first.number")
    goes_on = (F.lag("last.number").over(along) == F.col("first.number") - 1) & F.lag("value").over(along).eqNullSafe(F.col("value"))
    runs = runs.withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)).withColumn("run", F.sum("starts").over(along))
    joined = runs.groupBy(*FIGURE, "run").agg(
        F.first("value").alias("value"), F.min("first.at").alias("valid_from"), F.max_by("last.next_at", "last.number").alias("valid_to")
    )
    return _runs(groups.where("NOT many")).select(*columns).unionByName(joined.drop("run"))
