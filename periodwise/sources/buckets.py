"""Stored tables split into hash buckets, of which a change rewrites only the ones it touches.

A store holds any number of named tables whose rows carry a ``bucket`` (see ``BucketStore.bucket``).  A change writes
the touched buckets of each table into a folder of its own and then adds a version: a small table that says which change
holds each bucket and how each table's columns are declared.  Readers follow the newest version, so all tables switch
together, files of untouched buckets stay as they are, and a stopped change leaves the old state.  Nothing is deleted.

A table is always read with the columns its newest version declares: a column that older files lack is NULL there, and
one that is no longer declared is left out.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from periodwise.sources.snapshots import SnapshotStore


@dataclass
class Version:
    """Which change holds each bucket, and the columns of each table as JSON."""

    holders: list[str | None]
    schemas: dict[str, str] = field(default_factory=dict)


class BucketStore:
    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None) -> None:
        """A new store has ``buckets`` buckets, by default as many as Spark has shuffle partitions; an existing one keeps its number."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = SnapshotStore(spark, root)
        version = self.version()
        self.buckets = len(version.holders) if version else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def in_buckets(self, rows: DataFrame, key: str) -> DataFrame:
        """Rows with their bucket, each bucket in one task, so that it becomes one file."""
        return rows.withColumn("bucket", self.bucket(F.col(key))).repartition(self.buckets, "bucket")

    def touched_by(self, rows: DataFrame, key: str) -> list[int]:
        """The buckets that hold the rows' keys."""
        return [row.bucket for row in rows.select(self.bucket(F.col(key)).alias("bucket")).distinct().collect()]

    def version(self, number: int | None = None) -> Version | None:
        stored = self.versions.read(number)
        return Version(*stored.first()) if stored is not None else None

    def read(self, name: str, number: int | None = None) -> DataFrame | None:
        """A table with its ``bucket`` column; None when no version holds it."""
        version = self.version(number)
        return self._read(name, version) if version and name in version.schemas else None

    def _read(self, name: str, version: Version) -> DataFrame:
        path = f"{self.root}/tables/{name}"
        folders = [f"{path}/change={holder}" for holder in sorted({h for h in version.holders if h})]
        schema = T.StructType.fromJson(json.loads(version.schemas[name]))
        parts = T.StructType([*schema.fields, T.StructField("change", T.StringType()), T.StructField("bucket", T.IntegerType())])
        if not folders:
            return self.spark.createDataFrame([], parts).drop("change")
        rows = self.spark.read.schema(parts).option("basePath", path).parquet(*folders)
        # compares partition columns only, so files of replaced buckets are not opened
        current = F.get(F.array(*map(F.lit, version.holders)), F.col("bucket"))
        return rows.where(F.col("change") == current).drop("change")

    def change(self, touched: list[int] | None = None, number: int | None = None) -> Change:
        """A change of the touched buckets (default: all); ``number`` names the version it makes."""
        if number is None:
            number = (self.versions.current_version() or 0) + 1
        return Change(self, uuid.uuid4().hex, number, list(range(self.buckets)) if touched is None else touched)


    def put(self, name: str, rows: DataFrame, bucket_key: str, *more_keys: str, number: int | None = None) -> None:
        """Let ``rows`` (stored, one per key) take the place of a table's rows with the same keys, or add to them.

        Rows are spread by ``bucket_key``; ``more_keys`` tell rows with the same one apart.  Repeating it changes nothing.
        """
        change = self.change(self.touched_by(rows, bucket_key), number)
        if change.touched:
            current = self.read(name)
            if current is not None:
                others = current.where(current["bucket"].isin(change.touched)).drop("bucket")
                keys = [bucket_key, *more_keys]
                rows = others.join(rows.select(keys), keys, "left_anti").unionByName(rows)
            change.write(name, self.in_buckets(rows, bucket_key))
        change.commit()


class Change:
    """Tables as they will be once the change is committed."""

    def __init__(self, store: BucketStore, name: str, number: int, touched: list[int]) -> None:
        self.store = store
        self.name = name
        self.number = number
        self.touched = touched
        before = store.version() or Version([None] * store.buckets)
        holders = [name if bucket in set(touched) else holder for bucket, holder in enumerate(before.holders)]
        self.after = Version(holders, dict(before.schemas))

    def write(self, name: str, rows: DataFrame) -> None:
        """Store the rows of the touched buckets; the table's columns are from now on those of ``rows``."""
        rows.write.partitionBy("bucket").parquet(f"{self.store.root}/tables/{name}/change={self.name}")
        self.after.schemas[name] = T.StructType([f for f in rows.schema.fields if f.name != "bucket"]).json()

    def leave_out(self, name: str) -> None:
        """The new version will not hold this table."""
        self.after.schemas.pop(name, None)

    def read(self, name: str) -> DataFrame:
        return self.store._read(name, self.after)

    def commit(self) -> int:
        row = [(self.after.holders, self.after.schemas)]
        manifest = self.store.spark.createDataFrame(row, "holders array<string>, schemas map<string,string>").coalesce(1)
        return self.store.versions.write(manifest, self.number)
