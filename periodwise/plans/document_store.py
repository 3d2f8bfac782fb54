"""The stored statement documents: those loaded as a whole, and those merged into them since.

A merge stores only the documents that replace or add to others, and leaves the rest where it is.  Readers take the newest
version of each document.  Loading what the store holds (``fold_documents``) puts all of it into one part again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from periodwise.operators import upsert as up
from periodwise.sources.snapshots import PartStore


def load_documents(store: PartStore, doc_store: DataFrame) -> None:
    """Put all documents into the store, in place of those it holds."""
    store.replace("loaded", up.stored_versions(doc_store).select(*up.STORE_COLUMNS))


def fold_documents(store: PartStore) -> None:
    """Store the current documents as one part, so that reading them needs no merged ones."""
    load_documents(store, read_documents(store))


def read_documents(store: PartStore) -> DataFrame:
    loaded, *merged = [f"{store.root}/parts/{part}" for part in store.versions.read().first().parts]
    documents = store.spark.read.parquet(loaded)
    if not merged:
        return documents
    # a merge holds newer versions only, so a document that was merged is never taken from the load
    newest = up.newest_versions(store.spark.read.schema(documents.schema).parquet(*merged))
    return documents.join(newest.select("object_key"), "object_key", "left_anti").unionByName(newest)


def newer_documents(store: PartStore, fetches: DataFrame) -> DataFrame:
    """The fetched documents that replace or add to what the store holds.  Write them before merging: a merge leaves none."""
    return up.fetched_documents(fetches, up.winning_fetches(read_documents(store), fetches))


def put_documents(store: PartStore, newer: DataFrame, name: str) -> None:
    """Let ``newer`` (see ``newer_documents``) take the place of the documents with the same keys, once for each ``name``."""
    store.add(name, newer)
