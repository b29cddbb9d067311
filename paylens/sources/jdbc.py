"""Reads from operational databases over JDBC.

Connection settings come from the caller. A large table is read in day
ranges: each range becomes one partition of the read (one query per range),
so the database never serves the whole table in one statement and Spark
reads the ranges in parallel.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from paylens.functions.dates import check_period


def day_range_predicates(column: str, start, end, days_per_range: int = 1) -> list[str]:
    """``WHERE`` clauses covering whole days ``start`` to ``end`` in half-open ranges."""
    first, last = check_period(start, end)
    predicates = []
    day = first
    while day <= last:
        upper = min(day + dt.timedelta(days=days_per_range), last + dt.timedelta(days=1))
        predicates.append(
            f"{column} >= TIMESTAMP '{day.isoformat()} 00:00:00' AND {column} < TIMESTAMP '{upper.isoformat()} 00:00:00'"
        )
        day = upper
    return predicates


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    time_column: str | None = None,
    start=None,
    end=None,
    days_per_range: int = 1,
) -> DataFrame:
    """Read ``table`` over JDBC, split into day ranges of ``time_column`` when given."""
    props = dict(properties or {})
    if time_column is None:
        return spark.read.jdbc(url, table, properties=props)
    predicates = day_range_predicates(time_column, start, end, days_per_range)
    return spark.read.jdbc(url, table, predicates=predicates, properties=props)


def read_query(spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read the result of one SQL query over JDBC."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def overwrite_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Replace a table's rows and keep its definition (``TRUNCATE`` then insert)."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    writer = writer.option("truncate", "true")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
