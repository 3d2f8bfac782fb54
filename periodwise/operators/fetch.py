"""Fetching pages and documents for a table of requests.

The caller supplies the transport: a picklable callable taking the request row
(a dict with at least ``url``, and ``attempt``, counted from 1) and returning
``(http_status, body, error)``; an exception counts as a failure with its text
as the error.  A request is retried while it fails, up to ``attempts`` times,
pausing ``retry_delay`` seconds after a failure and ``pause`` seconds after a
success.  A request that never succeeds is logged like any other and does not
stop the job.

Spark runs the requests in ``concurrency`` tasks (``mapInPandas``), so the
request rate is bounded by ``concurrency / pause``.

Paid requests go through a ``RequestJournal``, which makes each of them at most
once, whatever is stopped or lost on the way:

* requests are dealt into small batches, which a few tasks of a Spark job take one
  after the other; a task announces a batch by a file before its first call, and stores
  its answers in another one before it takes the next;
* a task that finds a batch answered reads the answers; one that finds it announced by
  somebody else but not answered does not repeat it: its calls may have been made, so
  they are logged as failures.  This holds for a run that is started again as for a task
  that Spark starts again.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from periodwise.session import ship_package
from periodwise.sources.document_files import file_system
from periodwise.sources.snapshots import finished, qualified, written_once

Transport = Callable[[dict], tuple]

LOG_COLUMNS = "http_status int, body string, error string, attempts int"
#: tables that the answers are stored in, one after the other; a run that is started again skips the finished ones
PARTS = 4
IN_DOUBT = "not repeated: the call may have been made before a stop"


def is_ok(status, body, error) -> bool:
    return status == 200 and body is not None and error is None


@dataclass(frozen=True)
class CachedResponseTransport:
    """Answers attempt k of a request with the k-th stored response on its row (http_status, body, error).

    Used to replay stored responses (a page cache, logged API answers)
    through the same jobs that serve live requests.
    """

    answers_col: str = "cached_answers"

    def __call__(self, request: dict) -> tuple:
        answers = request.get(self.answers_col)
        if answers is None or len(answers) < request["attempt"]:
            return None, None, "no stored response"
        answer = answers[request["attempt"] - 1]
        return answer["http_status"], answer["body"], answer["error"]


def _ask(request: dict, transport: Transport, attempts: int = 1, retry_delay: float = 0.0, pause: float = 0.0) -> dict:
    """The last answer to a request that is repeated while it fails."""
    status = body = error = None
    n = 0
    while n < attempts:
        n += 1
        try:
            status, body, error = transport({**request, "attempt": n})
            status = None if status is None else int(status)
        except Exception as exc:
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if is_ok(status, body, error):
            time.sleep(pause)
            break
        if n < attempts:
            time.sleep(retry_delay)
    return {"http_status": status, "body": body, "error": error, "attempts": n}


def _fetch_partition(transport: Transport, attempts: int, retry_delay: float, pause: float, keep: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for req in pdf.to_dict("records"):
                req = {k: (None if (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v) for k, v in req.items()}
                out.append({**{k: req.get(k) for k in keep}, **_ask(req, transport, attempts, retry_delay, pause)})
            frame = pd.DataFrame(out, columns=keep + ["http_status", "body", "error", "attempts"])
            frame["http_status"] = frame["http_status"].astype("Int32")
            frame["attempts"] = frame["attempts"].astype("int32")
            yield frame

    return run


def fetch_with_retry(
    requests: DataFrame,
    transport: Transport,
    attempts: int = 10,
    retry_delay: float = 60.0,
    pause: float = 2.0,
    concurrency: int | None = None,
) -> DataFrame:
    """Run every request through the transport; one row per request: its columns, but for ``cached_`` ones, and the last answer.

    The result is lazy: write it before using it, or every use repeats the requests.
    """
    ship_package(requests.sparkSession)
    keep = [f for f in requests.schema.fields if not f.name.startswith("cached_")]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keep)
    src = requests.repartition(concurrency) if concurrency else requests
    return src.mapInPandas(
        _fetch_partition(transport, attempts, retry_delay, pause, [f.name for f in keep]), f"{ddl}, {LOG_COLUMNS}"
    )


class RequestJournal:
    """Paid requests below one folder, each made at most once, and their answers."""

    def __init__(self, spark: SparkSession, root: str, batch_size: int = 100, concurrency: int = 8) -> None:
        """``batch_size`` bounds the answers that a stop can lose: the ``concurrency`` tasks share it, up to chance in dealing."""
        if spark.sparkContext.getConf().get("spark.speculation", "false").lower() == "true":
            raise ValueError("turn spark.speculation off: a second copy of a task would log the first one's calls as failed")
        self.spark = spark
        self.root = root.rstrip("/")
        self.tasks = min(concurrency, batch_size)
        self.batch_size = batch_size // self.tasks

    def run(self, requests: DataFrame, transport: Transport) -> DataFrame:
        """Make the requests that were never tried and return all answers; a later run takes up where this one stopped.

        ``requests`` have a ``request_id``.  Only those of the first run count: they are stored before any call.
        """
        ship_package(self.spark)

        def planned() -> DataFrame:
            n_batches = max(1, -(-requests.count() // self.batch_size))
            batched = requests.withColumn("batch", F.pmod(F.xxhash64("request_id"), F.lit(n_batches)).cast("int"))
            return batched.withColumn("part", F.col("batch") % PARTS)

        plan = written_once(self.spark, f"{self.root}/planned", planned, "part")
        known = [f for f in plan.schema.fields if f.name not in ("batch", "part") and not f.name.startswith("cached_")]
        schema = StructType([*known, *StructType.fromDDL(LOG_COLUMNS).fields])
        fetch = _fetch_batch(transport, qualified(self.spark, self.root), [f.name for f in known])
        for part in range(PARTS):
            batches = plan.where(F.col("part") == part).repartition(self.tasks, "batch").groupBy("batch")
            written_once(self.spark, self._answers(part), lambda batches=batches: batches.applyInArrow(fetch, schema))
        return self.spark.read.schema(schema).parquet(*[finished(self.spark, self._answers(part)) for part in range(PARTS)])

    def _answers(self, part: int) -> str:
        return f"{self.root}/answers/{part}"


def _fetch_batch(transport: Transport, root: str, keep: list[str]) -> Callable[[pa.Table], pa.Table]:
    """Makes the calls of a batch that nobody has announced before, and stores their answers before it returns them."""

    def claimed(batch: str) -> bool:
        """Announce the batch; of two tasks that do so at the same time, one at most may go on."""
        system, folder = file_system(f"{root}/intended/{batch}")
        system.create_dir(folder)
        system.open_output_stream(f"{folder}/{uuid.uuid4().hex}").close()
        return len(system.get_file_info(fs.FileSelector(folder))) == 1

    def run(requests: pa.Table) -> pa.Table:
        batch = f"{requests['batch'][0].as_py():06d}"
        system, folder = file_system(f"{root}/answered")
        if system.get_file_info(f"{folder}/{batch}").is_file:
            with system.open_input_stream(f"{folder}/{batch}") as file:
                return pa.ipc.open_stream(file).read_all()
        if claimed(batch):
            answers = [_ask(request, transport) for request in requests.to_pylist()]
        else:
            answers = [{"http_status": None, "body": None, "error": IN_DOUBT, "attempts": 0}] * len(requests)
        found = requests.select(keep)
        for name, kind in (("http_status", pa.int32()), ("body", pa.string()), ("error", pa.string()), ("attempts", pa.int32())):
            found = found.append_column(name, pa.array([answer[name] for answer in answers], kind))
        system.create_dir(folder)
        # the answers appear whole or not at all
        unfinished = f"{folder}/_{uuid.uuid4().hex}"
        with system.open_output_stream(unfinished) as file, pa.ipc.new_stream(file, found.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(found)
        system.move(unfinished, f"{folder}/{batch}")
        return found

    return run
