"""Typed reads of the source tables and the bundle that carries them.

A table is read with its declared schema (``paylens.schemas``): every declared
column must exist and be readable as its type, otherwise the read fails before
any job runs. Extra columns in the files are ignored, and because only the
declared columns are selected, Catalyst still prunes the scan to the columns a
report actually uses.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import schemas
from paylens.functions import dates

# Lookup tables are broadcast only when their row count is at most this bound;
# larger ones are joined with a shuffle join (AQE may still convert it).
BROADCAST_MAX_ROWS = 1_000_000

# Stored order tables may be partitioned by the day of ``created_at`` under this name.
DAY = "day"
ORDER_TABLES = ("invoice", "withdraw")


class SchemaMismatchError(ValueError):
    """A source lacks a declared column or stores it with an unreadable type."""


def _widens(source: T.DataType, target: T.DataType) -> bool:
    """True when values of ``source`` convert to ``target`` without loss."""
    if source == target:
        return True
    integral = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]
    if source in integral and target in integral:
        return integral.index(source) <= integral.index(target)
    if isinstance(source, T.DecimalType) and isinstance(target, T.DecimalType):
        return source.scale <= target.scale and (
            source.precision - source.scale <= target.precision - target.scale
        )
    if source in integral and isinstance(target, T.DecimalType):
        digits = {0: 3, 1: 5, 2: 10, 3: 19}[integral.index(source)]
        return target.precision - target.scale >= digits
    if isinstance(source, T.ArrayType) and isinstance(target, T.ArrayType):
        return _widens(source.elementType, target.elementType)
    return False


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` in declared order, typed as declared.

    Raises :class:`SchemaMismatchError` when a column is missing or has a type
    that does not convert losslessly (for example a zoned timestamp where a
    zone-less one is declared, or text where a number is declared).
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    columns = []
    for field in schema.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name}")
            continue
        found = present[field.name]
        if not _widens(found, field.dataType):
            problems.append(
                f"column {field.name} is {found.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
            continue
        column = F.col(field.name)
        if found != field.dataType:
            column = column.cast(field.dataType)
        columns.append(column.alias(field.name))
    if problems:
        raise SchemaMismatchError(f"{name}: " + "; ".join(problems))
    return df.select(*columns)


class Tables:
    """The source tables of one data set, read lazily and typed on first use.

    ``Tables.from_folder`` expects one Parquet table per name
    (``<folder>/<name>.parquet``); ``Tables.from_frames`` wraps DataFrames
    that come from elsewhere (JDBC, tests, an ingest job). Only the tables a
    report touches are ever read.

    An order table may be partitioned by ``day``, as the daily extract writes
    it; reports over a period then read only the folders of its days.
    """

    # Size checks of lookup tables read from a folder, shared by every bundle
    # over the same folder in one application: lookup tables are fixed lists.
    _shared_sizes: dict[tuple[str, str, str], bool] = {}

    def __init__(self, loaders: Mapping[str, object], identity: tuple[str, str] | None = None):
        self._loaders = dict(loaders)
        self._frames: dict[str, DataFrame] = {}
        self._small: dict[str, bool] = {}
        self._identity = identity

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Tables:
        folder = folder.rstrip("/")

        def loader(name: str):
            return lambda: spark.read.parquet(f"{folder}/{name}.parquet")

        identity = (spark.sparkContext.applicationId, folder)
        return cls({name: loader(name) for name in schemas.SOURCE_SCHEMAS}, identity)

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> Tables:
        return cls({name: lambda df=df: df for name, df in frames.items()})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in self._loaders:
                raise KeyError(f"no table {name!r} in this data set")
            self._frames[name] = conform(self._loaders[name](), schemas.SOURCE_SCHEMAS[name], name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> Tables:
        """A copy of this bundle with some tables swapped for other DataFrames."""
        loaders = dict(self._loaders)
        for name, df in frames.items():
            loaders[name] = lambda df=df: df
        replaced = Tables(loaders, self._identity)
        replaced._small = {k: v for k, v in self._small.items() if k not in frames}
        return replaced

    def within(self, start, end=None) -> Tables:
        """A copy whose order tables hold the orders created on whole days ``start`` to ``end``, or since ``start``.

        Of a table partitioned by day only those days are read.
        """
        first = dates.to_date(start, "start")
        last = None if end is None else dates.to_date(end, "end")

        def restricted(load) -> DataFrame:
            rows = load()
            if DAY in rows.columns:
                rows = rows.where(F.col(DAY) >= F.lit(first))
                rows = rows if last is None else rows.where(F.col(DAY) <= F.lit(last))
            created = dates.since("created_at", first) if last is None else dates.in_period("created_at", first, last)
            return rows.where(created)

        loaders = dict(self._loaders)
        for name in ORDER_TABLES:
            if name in loaders:
                loaders[name] = lambda load=loaders[name]: restricted(load)
        copy = Tables(loaders, self._identity)
        copy._small = dict(self._small)
        return copy

    def is_small(self, name: str) -> bool:
        """True when the table has at most ``BROADCAST_MAX_ROWS`` rows (checked once)."""
        if name not in self._small:
            shared = None if self._identity is None else (*self._identity, name)
            if shared is not None and shared in Tables._shared_sizes:
                self._small[name] = Tables._shared_sizes[shared]
            else:
                df = self.table(name)
                self._small[name] = df.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
                if shared is not None:
                    Tables._shared_sizes[shared] = self._small[name]
        return self._small[name]

    def lookup(self, name: str) -> DataFrame:
        """A lookup table, marked for broadcast when its size is proven small.

        The row count is checked once per bundle. Beyond
        ``BROADCAST_MAX_ROWS`` the table is returned unmarked, so the planner
        falls back to a shuffle join.
        """
        df = self.table(name)
        return F.broadcast(df) if self.is_small(name) else df

    def register_views(self, names=None) -> None:
        """Register the (typed) tables as temporary views under their names, for SQL."""
        for name in names or self._loaders:
            self.table(name).createOrReplaceTempView(name)

    def sql(self, spark: SparkSession, text: str, **params) -> DataFrame:
        """Run SQL over the tables with named parameters bound as literals (``:name``).

        Values are bound by Spark, never spliced into the text.
        """
        self.register_views()
        return spark.sql(text, args=params or None)

    @property
    def invoice(self) -> DataFrame:
        return self.table("invoice")

    @property
    def withdraw(self) -> DataFrame:
        return self.table("withdraw")

    @property
    def ticket(self) -> DataFrame:
        return self.table("ticket")

    @property
    def appeal(self) -> DataFrame:
        return self.table("appeal")
