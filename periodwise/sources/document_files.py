"""Statement documents as files, one JSON file per ticker in one folder, and what changed there since the last look.

The ticker is the file name without ``.json``.  Letters, digits, ``-`` and inner dots stand for themselves; every other
character is written as ``~`` and the two hexadecimal digits of each of its UTF-8 bytes, since blanks, slashes or a leading
``_`` or ``.`` would be lost or hide the file.  Contents are read and written whole and unchanged.

Files are listed once, by name, size and time.  Reading and writing them is spread over Spark tasks, through whatever file
system the folder's URI names.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession

from periodwise.session import ship_package

SUFFIX = ".json"
LISTING = "ticker string, file string, size bigint, modified_ns bigint"


def file_name(ticker: str) -> str:
    encoded = re.sub(r"[^A-Za-z0-9.-]", lambda m: "".join(f"~{b:02x}" for b in m[0].encode()), ticker)
    return (f"~{ord('.'):02x}{encoded[1:]}" if encoded.startswith(".") else encoded) + SUFFIX


def ticker_of(name: str) -> str:
    raw = re.sub(rb"~([0-9a-f]{2})", lambda m: bytes([int(m[1], 16)]), name.removesuffix(SUFFIX).encode())
    return raw.decode()


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def write_documents(documents: DataFrame, folder: str) -> None:
    """Write each (ticker, body) as its own file, replacing the ticker's file if there is one.

    A file appears whole or not at all: it is written under a hidden name first.
    """
    ship_package(documents.sparkSession)
    system, path = file_system(folder)
    system.create_dir(path)

    def write(rows: Iterator[Row]) -> None:
        system, path = file_system(folder)
        for row in rows:
            unfinished = f"{path}/_{uuid.uuid4().hex}"
            with system.open_output_stream(unfinished) as file:
                file.write(row.body.encode())
            system.move(unfinished, f"{path}/{file_name(row.ticker)}")

    documents.select("ticker", "body").where("ticker IS NOT NULL AND body IS NOT NULL").foreachPartition(write)


def list_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's document files: ticker, file, size and time of the last write in nanoseconds."""
    system, path = file_system(folder)
    files = system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    found = [f for f in files if f.is_file and f.base_name.endswith(SUFFIX) and f.base_name[0] not in "_."]
    table = pa.table(
        {
            "ticker": pa.array([ticker_of(f.base_name) for f in found], pa.string()),
            "file": pa.array([f.base_name for f in found], pa.string()),
            "size": pa.array([f.size for f in found], pa.int64()),
            "modified_ns": pa.array([f.mtime_ns for f in found], pa.int64()),
        }
    )
    return spark.createDataFrame(table, LISTING)


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """The listed files with their whole content as ``body``; an empty file gives an empty text."""
    spark = files.sparkSession
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        for batch in batches:
            for start in range(0, len(batch), 64):
                some = batch.slice(start, 64)
                bodies = []
                for name in some["file"].to_pylist():
                    with system.open_input_stream(f"{path}/{name}") as file:
                        bodies.append(file.read().decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(bodies, pa.string())], [*some.schema.names, "body"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in files.schema)
    return files.repartition(spark.sparkContext.defaultParallelism).mapInArrow(read, f"{kinds}, body string")
