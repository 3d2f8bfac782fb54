"""Merging fetched documents into the document store, and what the merge changes.

Every stored row is a version of its object key at ``modified_at``; every
successful fetch is a version of ``statements/<ticker>.json`` at
``requested_at``.  The merged store keeps, per key, the version with the
greatest time; on equal times a fetched version beats a stored one and, among
fetched versions, the greater request id wins.  Failed fetches never replace
anything.

Which versions win is decided without their bodies: the fetches are reduced to
the newest one per key, map-side first, so a hot ticker never lands in one task,
and compared with the keys and times of the store.  Stored bodies then only pass
by the (short) list of replaced keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodwise.functions.names import object_key
from periodwise.operators.documents import SECTIONS, replaced_blocks
from periodwise.operators.fetch_log import is_success

STORE_COLUMNS = ("object_key", "body", "modified_at", "source", "request_id")


def stored_versions(store: DataFrame) -> DataFrame:
    """Store rows with source and request id; a store written by an earlier merge keeps its own."""
    cols = set(store.columns)
    source = F.col("source") if "source" in cols else F.lit("stored")
    request_id = F.col("request_id").cast("bigint") if "request_id" in cols else F.lit(None).cast("bigint")
    return store.select("object_key", "body", "modified_at", source.alias("source"), request_id.alias("request_id"))


def _version(at: str) -> Column:
    """Versions in order: by time, then stored before fetched, then by request id."""
    return F.struct(F.col(at).alias("at"), F.coalesce(F.col("request_id").cast("bigint"), F.lit(None)).alias("request_id"))


def winning_fetches(store: DataFrame, fetches: DataFrame) -> DataFrame:
    """(object_key, at, request_id) of each fetch that replaces a stored document or adds one; no body is read from the store.

    A fetch that the store already holds wins nothing, so merging the same fetches again changes nothing.
    """
    keyed = fetches.where(is_success()).select(object_key(F.col("ticker")).alias("object_key"), _version("requested_at").alias("new"))
    newest = keyed.groupBy("object_key").agg(F.max("new").alias("new"))
    old = stored_versions(store).select("object_key", _version("modified_at").alias("old"))
    won = newest.join(old, "object_key", "left").where(F.col("old").isNull() | (F.col("new") > F.col("old")))
    return won.select("object_key", "new.at", "new.request_id")


def fetched_documents(fetches: DataFrame, winners: DataFrame) -> DataFrame:
    """Store rows for the winning fetches; a fetch logged twice gives one."""
    rows = fetches.where(is_success()).select(
        object_key(F.col("ticker")).alias("object_key"), "body", F.col("requested_at").alias("at"), F.col("request_id").cast("bigint").alias("request_id")
    )
    won = rows.join(winners, ["object_key", "at", "request_id"], "left_semi")
    one = won.groupBy("object_key", "at", "request_id").agg(F.min("body").alias("body"))
    return one.select("object_key", "body", F.col("at").alias("modified_at"), F.lit("fetched").alias("source"), "request_id")


def newest_versions(versions: DataFrame) -> DataFrame:
    """Of fetched documents in several versions, the newest one of each key; only keys and times are compared."""
    newest = versions.groupBy("object_key").agg(F.max(_version("modified_at")).alias("new"))
    winners = newest.select("object_key", F.col("new.at").alias("modified_at"), "new.request_id")
    return versions.join(winners, ["object_key", "modified_at", "request_id"], "left_semi")


def document_upsert(store: DataFrame, fetches: DataFrame) -> DataFrame:
    """The merged store: one row per key in either input, holding its newest version."""
    winners = winning_fetches(store, fetches)
    kept = stored_versions(store).join(winners.select("object_key"), "object_key", "left_anti")
    return kept.select(*STORE_COLUMNS).unionByName(fetched_documents(fetches, winners))


def replaced_documents(store: DataFrame, merged: DataFrame) -> DataFrame:
    """Keys whose merged version came from a fetch and that existed in the store: old and new body.

    Only the replaced keys are joined to the store (a key appears once on each
    side, so this join has no hot key).
    """
    new = merged.where(F.col("source") == "fetched").select("object_key", F.col("body").alias("new_body"))
    old = store.select("object_key", F.col("body").alias("old_body"))
    return new.join(old, "object_key")


def _single_labels(version: str) -> Column:
    """The period labels of a version, NULL in place of those that stand there more than once."""
    labels = F.col(version)["fiscal_year"]
    return F.transform(labels, lambda x: F.when(F.size(F.filter(labels, lambda y: y == x)) == 1, x))


def _shared_axis(store: DataFrame, merged: DataFrame) -> DataFrame:
    """Replaced documents per frequency, with the single labels of both versions and the labels that either one holds."""
    blocks = replaced_blocks(replaced_documents(store, merged))
    labelled = blocks.select("*", _single_labels("old").alias("old_labels"), _single_labels("new").alias("new_labels"))
    return labelled.withColumn("labels", F.array_compact(F.array_union("old_labels", "new_labels")))


def _place(version: str) -> Column:
    """Where a version holds the period of column ``fiscal_year``, from 0; NULL where it does not."""
    at = F.array_position(f"{version}_labels", F.col("fiscal_year"))
    return F.when(at > 0, (at - 1).cast("int"))


def statement_changes(store: DataFrame, merged: DataFrame) -> DataFrame:
    """Cell-level differences between each replaced document and its replacement, compared within the document's row."""
    versions = ("old", "new")
    sections = F.array(
        *[F.struct(F.lit(s).alias("section"), *[F.col(v)[s].alias(v) for v in versions]) for s in SECTIONS]
    )
    per_section = _shared_axis(store, merged).select("ticker", "frequency", "labels", "old_labels", "new_labels", F.explode(sections).alias("s"))
    names = F.array_union(*[F.coalesce(F.map_keys(f"s.{v}"), F.array().cast("array<string>")) for v in versions])
    per_metric = per_section.select("*", F.explode(names).alias("metric"))
    # a metric that is no array still has its cells, all of them NULL
    held = [F.coalesce(F.map_contains_key(f"s.{v}", F.col("metric")), F.lit(False)).alias(f"{v}_held") for v in versions]
    values = [F.try_element_at(f"s.{v}", F.col("metric")).alias(f"{v}_values") for v in versions]
    metrics = per_metric.select("ticker", "frequency", "s.section", "metric", "labels", "old_labels", "new_labels", *held, *values)
    cells = metrics.select("*", F.explode("labels").alias("fiscal_year")).select(
        "ticker", "frequency", "section", "fiscal_year", "metric",
        *[F.when(F.col(f"{v}_held"), _place(v)).alias(f"{v}_place") for v in versions],
        *[F.get(f"{v}_values", _place(v)).alias(f"{v}_value") for v in versions],
    )
    in_old, in_new = F.col("old_place").isNotNull(), F.col("new_place").isNotNull()
    change = (
        F.when(~in_old & in_new, "added")
        .when(in_old & ~in_new, "removed")
        .when(in_old & in_new & ~F.col("old_value").eqNullSafe(F.col("new_value")), "changed")
    )
    key = ("ticker", "frequency", "section", "fiscal_year", "metric")
    return cells.select(*key, change.alias("change"), "old_value", "new_value").where(F.col("change").isNotNull())


def preliminary_finalized(store: DataFrame, merged: DataFrame) -> DataFrame:
    """Periods flagged preliminary in the replaced document and final in its replacement."""
    periods = _shared_axis(store, merged).select("*", F.explode("labels").alias("fiscal_year"))
    flag = {v: F.get(F.col(v)["preliminary"], _place(v)) for v in ("old", "new")}
    return periods.where((flag["old"] == 1) & (flag["new"] == 0)).select("ticker", "frequency", "fiscal_year")
