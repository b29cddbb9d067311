"""A keyed table maintained from a streaming query's micro-batches.

Each micro-batch's changed rows (output mode ``update`` or ``append``) are
written once as their own Parquet folder, tagged with the batch id, and a
marker file commits the batch. A batch replayed after a failure finds its
marker and is skipped, so together with the query's checkpoint every row
counts exactly once. The current table is the newest committed row of each
key, computed as an aggregation that combines map-side.

Layout under the table path::

    batch=<id>/attempt=<uuid>/...   rows written for one micro-batch
    _batches/<id>                   marker naming the committed attempt
    base/g=<uuid>/...               compacted current rows up to some batch
    _bases/<last batch id>          marker naming the committed base

:meth:`ChangeLogTable.compact` folds the committed batches into a base, so
readers combine one base with the batches after it instead of every batch
ever written. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.sources import storage


class ChangeLogTable:
    """Keyed table built from the changed rows of each micro-batch."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: write and commit one micro-batch once."""
        marker = f"{self.path}/_batches/{batch_id:012d}"
        if storage.exists(self.spark, marker):
            return
        folder = f"{self.path}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.parquet(folder)
        storage.write_marker(self.spark, marker, folder)

    def _committed(self) -> list[tuple[int, str]]:
        folder = f"{self.path}/_batches"
        return [
            (int(name), storage.read_marker(self.spark, f"{folder}/{name}"))
            for name in storage.list_names(self.spark, folder)
            if name.isdigit()
        ]

    def _base(self) -> tuple[int, str | None]:
        folder = f"{self.path}/_bases"
        names = [n for n in storage.list_names(self.spark, folder) if n.isdigit()]
        if not names:
            return -1, None
        last = max(names, key=int)
        return int(last), storage.read_marker(self.spark, f"{folder}/{last}")

    def read(self, schema=None) -> DataFrame | None:
        """The newest committed row of each key; ``None`` before the first batch."""
        upto, base = self._base()
        folders = [folder for batch_id, folder in self._committed() if batch_id > upto]
        if base is not None:
            folders = [base, *folders]
        if not folders:
            return None
        rows = self.spark.read.parquet(*folders)
        values = [c for c in rows.columns if c not in self.keys and c != "_batch"]
        newest = F.max(F.struct(F.col("_batch"), *[F.col(c) for c in values])).alias("_row")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])

    def compact(self) -> int | None:
        """Write the current rows as a new base covering every committed batch.

        Returns the last batch id the base covers, or ``None`` when nothing
        was committed yet. Run it between micro-batches (for example from a
        scheduled job while the stream is stopped).
        """
        committed = self._committed()
        if not committed:
            return None
        last = max(batch_id for batch_id, _ in committed)
        current = self.read()
        folder = f"{self.path}/base/g={uuid.uuid4().hex[:12]}"
        current.withColumn("_batch", F.lit(last).cast("long")).write.parquet(folder)
        marker = f"{self.path}/_bases/{last:012d}"
        if not storage.exists(self.spark, marker):
            storage.write_marker(self.spark, marker, folder)
        return last
