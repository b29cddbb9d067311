"""CSV export and reload that keep every value.

The writer quotes text that needs it, keeps leading and trailing blanks,
writes NULL as ``\\N`` and empty text as ``""``; the reader takes the declared
schema, reads quoted line breaks and maps both back. (A text that is
exactly ``\\N`` gets one more backslash, and so do texts that look like it
with more of them; reading takes it off again.)
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "\\N"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _map_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    texts = {field.name for field in df.schema if isinstance(field.dataType, T.StringType)}
    return df.select(*(change(df[name]).alias(name) if name in texts else df[name] for name in df.columns))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV folder with one header line and no index column."""
    marked = lambda text: F.when(text.rlike(r"^\\+N$"), F.concat(F.lit("\\"), text)).otherwise(text)
    (
        _map_texts(df, marked).write.mode(mode)
        .options(**_COMMON)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", NULL_TEXT)
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with its declared schema."""
    plain = lambda text: F.when(text.rlike(r"^\\{2,}N$"), F.substr(text, F.lit(2))).otherwise(text)
    read = (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", NULL_TEXT)
        .option("emptyValue", "")
        .csv(path)
    )
    return _map_texts(read, plain)


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """True when both hold the same multiset of rows (NULLs compared as equal)."""
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()
