"""Snapshot tables that are replaced as a whole, and day-partitioned tables
that are committed one day at a time.

A snapshot table keeps each replacement as a new generation folder and
records it in a small commit log once its data is fully written. Readers
take the newest committed generation, so a run that fails before its commit
leaves the previous snapshot in force. Older generations are kept; prune
them with your own retention policy.

Layout under the table path::

    data/g=<generation>/...   one Parquet folder per replacement
    _commits/g=<generation>/  one JSON record per committed generation
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.sources import storage


def _records(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Commit records under ``folder`` as ``(sequence, generation)``, oldest first.

    A record is a marker file named ``<sequence>-<generation>``.
    """
    records = []
    for name in storage.list_names(spark, folder):
        sequence, _, generation = name.partition("-")
        if sequence.isdigit() and generation:
            records.append((int(sequence), generation))
    return sorted(records)


def _new_generation(records: list[tuple[int, str]]) -> tuple[int, str]:
    sequence = (records[-1][0] + 1) if records else 1
    return sequence, uuid.uuid4().hex[:12]


class SnapshotTable:
    """A table replaced as a whole, where a failed replacement changes nothing."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        # Rows written by the last replace, counted while writing.
        self.last_row_count: int | None = None

    def current_generation(self) -> str | None:
        records = _records(self.spark, f"{self.path}/_commits")
        return records[-1][1] if records else None

    def exists(self) -> bool:
        return self.current_generation() is not None

    def read(self) -> DataFrame:
        """The rows of the newest committed generation."""
        generation = self.current_generation()
        if generation is None:
            raise FileNotFoundError(f"snapshot {self.path} has no committed rows yet")
        return self.spark.read.parquet(f"{self.path}/data/g={generation}")

    def _commit_lines(self) -> list[str]:
        records = storage.list_names(self.spark, f"{self.path}/_commits")
        return storage.read_marker(self.spark, f"{self.path}/_commits/{records[-1]}").split("\n") if records else []

    def row_count(self) -> int:
        """Rows of the newest committed contents, as counted while writing; 0 without a commit."""
        lines = self._commit_lines()
        return int(lines[0]) if lines else 0

    def label(self) -> str | None:
        """What the newest committed contents were labelled with; None without a commit or a label."""
        lines = self._commit_lines()
        return lines[1] if len(lines) > 1 else None

    def replace(self, df: DataFrame, label: str | None = None) -> str:
        """Write ``df`` as the new contents and commit it; returns the generation.

        The data is written to a fresh folder first; only after that write
        succeeds is the commit recorded, which makes it the current contents.
        """
        sequence, generation = _new_generation(_records(self.spark, f"{self.path}/_commits"))
        observation = Observation(f"rows_{generation}")
        df.observe(observation, F.count(F.lit(1)).alias("rows")).write.parquet(f"{self.path}/data/g={generation}")
        self.last_row_count = observation.get["rows"]
        content = str(self.last_row_count) if label is None else f"{self.last_row_count}\n{label}"
        storage.write_marker(self.spark, f"{self.path}/_commits/{sequence:08d}-{generation}", content)
        return generation


class DayPartitionedTable:
    """A table partitioned by a day column whose days are committed one by one.

    :meth:`write_days` first writes the rows of a run to a staging folder,
    partitioned by day, in one Spark job. It then commits the days one at a
    time by moving each staged day folder into the table; the folder it
    replaces is moved aside under ``_replaced`` (never deleted). A marker
    records each committed day, so a run that stops part-way resumes with
    the days not yet committed, and a run that completed is followed by a
    fresh one. Each run is identified by ``run_key`` (for example the job
    name and its parameters).

    A day with no rows in a run becomes empty.
    """

    def __init__(self, spark: SparkSession, path: str, day_column: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.day_column = day_column
        self.schema = schema

    def read(self) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.path)

    def read_days(self, first: dt.date, last: dt.date) -> DataFrame:
        day = F.col(self.day_column)
        try:
            return self.read().where((day >= F.lit(first)) & (day <= F.lit(last)))
        except AnalysisException:
            if self.schema is None:
                raise
            return self.spark.createDataFrame([], self.schema)

    def _progress(self, run_key: str) -> str:
        return f"{self.path}/_progress/{run_key}"

    def write_days(self, df: DataFrame, days: Iterable[dt.date], run_key: str, stop_after: int | None = None) -> list[dt.date]:
        """Commit the rows of ``df`` for each day in ``days``; returns the days committed now.

        ``stop_after`` stops the run after that many days, as an interrupted
        run would.
        """
        progress = self._progress(run_key)
        runs = _records(self.spark, f"{progress}/runs")
        finished = {g for _, g in _records(self.spark, f"{progress}/finished")}
        if runs and runs[-1][1] not in finished:
            sequence, generation = runs[-1]
        else:
            sequence, generation = _new_generation(runs)
            storage.write_marker(self.spark, f"{progress}/runs/{sequence:08d}-{generation}")
        done_folder = f"{progress}/days/{generation}"
        done = set(storage.list_names(self.spark, done_folder))
        pending = [day for day in sorted(set(days)) if day.isoformat() not in done]
        # Staged afresh on every call: rows staged before a stop may be older than what other runs committed since.
        attempt = f"{self.path}/_staging/{run_key}/{generation}/a={uuid.uuid4().hex[:8]}"
        if pending:
            df.where(F.col(self.day_column).isin(pending)).write.partitionBy(self.day_column).parquet(attempt)
        written = []
        for day in pending:
            if stop_after is not None and len(written) >= stop_after:
                return written
            part = f"{self.day_column}={day.isoformat()}"
            source, target = f"{attempt}/{part}", f"{self.path}/{part}"
            if storage.exists(self.spark, target):
                aside = f"{self.path}/_replaced/{run_key}/{generation}/{uuid.uuid4().hex[:8]}"
                storage.move(self.spark, target, f"{aside}/{part}")
            if storage.exists(self.spark, source):
                storage.move(self.spark, source, target)
            storage.write_marker(self.spark, f"{done_folder}/{day.isoformat()}")
            written.append(day)
        storage.write_marker(self.spark, f"{progress}/finished/{sequence:08d}-{generation}")
        return written
