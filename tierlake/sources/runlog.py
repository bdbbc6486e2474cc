"""A run log of our own timed jobs, in the shape of an engine's query history.

Each entry has the columns of ``query_log`` (query_id, source, user_name,
query, state, error_code, created, started, end, output_rows), so the
run-time reports read it exactly like the engine history. Entries collect
on the Spark driver (a few per job) and are appended to a Parquet table in one
write per batch.
"""

from __future__ import annotations

import datetime as _dt
import getpass
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tierlake.sources.raw import SCHEMAS


class RunLog:
    def __init__(self, spark: SparkSession, path: str, user: str | None = None):
        self.spark, self.path = spark, path
        self.user = user or getpass.getuser()
        self.pending: list[tuple] = []

    @contextmanager
    def run(self, source: str, query: str):
        """Time the body; record FINISHED with its output rows, or FAILED with the error."""
        created = _dt.datetime.now()
        entry = {"rows": None}
        start = time.perf_counter()
        started = created
        try:
            yield entry
        except Exception as err:
            end = started + _dt.timedelta(seconds=time.perf_counter() - start)
            self._add(source, query, "FAILED", type(err).__name__, created, started, end, None)
            raise
        end = started + _dt.timedelta(seconds=time.perf_counter() - start)
        self._add(source, query, "FINISHED", None, created, started, end, entry["rows"])

    def _add(self, source, query, state, error, created, started, end, rows) -> None:
        self.pending.append((uuid.uuid4().hex, source, self.user, query, state, error,
                             created, started, end, rows))

    def flush(self) -> None:
        if self.pending:
            df = self.spark.createDataFrame(self.pending, SCHEMAS["query_log"])
            df.coalesce(1).write.mode("append").parquet(self.path)
            self.pending = []

    def read(self) -> DataFrame:
        self.flush()
        return self.spark.read.schema(SCHEMAS["query_log"]).parquet(self.path)
