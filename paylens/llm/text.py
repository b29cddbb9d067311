"""Text helpers shared by the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. ``bytes.split()`` and ``bytes.lower()`` follow
exactly that rule and touch A-Z alone, so Python code works on UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda body that names an expensive column would compute it again for
    every element; a lambda variable holds the finished value instead.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.array_remove(F.split(trimmed, r"[ \t\n\x0B\f\r]+"), "")


def windows(items: Column, length: int) -> Column:
    """64-bit hashes of all runs of ``length`` neighbouring array items; bind ``items`` with ``let``."""
    return F.when(
        F.size(items) >= length,
        F.transform(
            F.sequence(F.lit(1), F.size(items) - (length - 1)),
            lambda start: F.xxhash64(F.slice(items, start, length)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a stable split into folds. A NULL id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> list[tuple]:
    """About ``rows`` (text, label) pairs to fit a classifier on, chosen by a hash of the document id.

    All labelled rows are taken when there are no more than ``rows``.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("labelled_id"), F.col(label).alias("label")
    )
    total = known.count()
    chosen = known.filter(F.pmod(F.xxhash64("labelled_id"), F.lit(max(total, 1))) < rows)
    pairs = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["labelled_id"]).select("text", "label")
    return sorted((row.text or "", row.label) for row in pairs.collect())


def broadcast_if_small(keys: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``keys``, written to the checkpoint folder and counted, to be broadcast when there are at most ``rows``."""
    keys = keys.checkpoint()
    return F.broadcast(keys) if keys.count() <= rows else keys
