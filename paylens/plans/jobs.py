"""Jobs that write: snapshot refreshes, merges, exports and resumable
day-partitioned builds.

Each job computes its result as one Spark plan and writes it through a sink
that leaves the previous contents in force until the new contents are
complete (see :mod:`paylens.sources.snapshots`).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import schemas
from paylens.functions import dates
from paylens.plans import ingest
from paylens.plans.merchant_reports import client_daily_report, client_period_summary, rejected_ticket_causes
from paylens.plans.payer_dashboard import (
    METRIC_COLUMNS,
    PAYER_KEY,
    active_payers,
    payer_metrics,
    recent_invoices,
    year_to_date,
)
from paylens.sources.files import read_csv, same_rows, write_csv
from paylens.sources.snapshots import DayPartitionedTable, SnapshotTable
from paylens.sources.tables import Tables
from paylens.sources.workspace import checkpoint_dir


class ExportMismatchError(RuntimeError):
    """Rows read back from an export differ from the rows written."""


def _day_label(as_of) -> str:
    return dates.to_date(as_of, "as_of").isoformat()


def active_payers_refresh(tables: Tables, as_of, snapshot: SnapshotTable) -> DataFrame:
    """Replace the active-payer snapshot with the cohort at ``as_of``; returns the snapshot rows."""
    snapshot.replace(active_payers(recent_invoices(tables, as_of), as_of), label=_day_label(as_of))
    return snapshot.read()


def payer_metrics_refresh(
    tables: Tables, as_of, cohort: SnapshotTable, target: SnapshotTable, ticket_scope: str = "week"
) -> DataFrame:
    """Replace the payer dashboard snapshot for the year to ``as_of``, over the cohort snapshot.

    Raises ``ValueError`` when the cohort was refreshed for another day.
    """
    start, end = year_to_date(as_of)
    if cohort.label() != _day_label(as_of):
        raise ValueError(f"the cohort at {cohort.path} is of {cohort.label() or 'no day'}, not of {end}; refresh it first")
    target.replace(payer_metrics(tables, cohort.read(), start, end, ticket_scope))
    return target.read()


def payer_dashboard_refresh(spark: SparkSession, tables: Tables, as_of, folder: str) -> DataFrame:
    """Refresh the cohort, then the dashboard from that cohort, under ``folder``.

    Writes ``<folder>/top_payers`` and ``<folder>/info_about_payers``. A
    failed step leaves its own previous snapshot in force.
    """
    cohort = SnapshotTable(spark, f"{folder.rstrip('/')}/top_payers")
    target = SnapshotTable(spark, f"{folder.rstrip('/')}/info_about_payers")
    active_payers_refresh(tables, as_of, cohort)
    return payer_metrics_refresh(tables, as_of, cohort, target)


def warehouse_refresh(spark: SparkSession, raw: Mapping[str, DataFrame], lookups: Tables, as_of, folder: str) -> DataFrame:
    """Load the four raw sources, then refresh the cohort and dashboard from the typed tables.

    ``raw`` holds ``invoice``, ``withdraw``, ``ticket`` and ``appeal`` as
    exported, ``lookups`` the client and currency lists. All tables lie under
    ``folder``. A load that fails ends the run before either snapshot is
    touched. Returns ``source, rows_read, rows_accepted, rows_quarantined``;
    quarantined tickets are copies, as every ticket is accepted.
    """
    folder = folder.rstrip("/")
    day = dates.to_date(as_of, "as_of")
    typed, report = {}, []
    for source, load in ingest.LOADS.items():
        typed[source] = load(spark, raw[source], folder)
        accepted = SnapshotTable(spark, f"{folder}/{source}").row_count()
        quarantined = SnapshotTable(spark, f"{folder}/{source}_quarantine").row_count()
        read = accepted if source == "ticket" else accepted + quarantined
        report.append((source, read, accepted, quarantined))
    payer_dashboard_refresh(spark, lookups.replace(**typed), day, folder)
    return spark.createDataFrame(report, "source string, rows_read long, rows_accepted long, rows_quarantined long")


def merge_by_key(current: DataFrame | None, result: DataFrame, keys) -> tuple[DataFrame, DataFrame]:
    """Merge ``result`` into ``current`` by key: insert, update, delete absent keys.

    Returns the merged rows (unchanged rows keep their stored values) and a
    per-action row count (``insert``, ``update``, ``delete``, ``same``).
    """
    keys = list(keys)
    values = [c for c in result.columns if c not in keys]
    if current is None:
        counts = result.groupBy().count().select(F.lit("insert").alias("action"), "count")
        return result, counts
    old = current.select(*keys, F.struct(*values).alias("_old"))
    new = result.select(*keys, F.struct(*values).alias("_new"))
    condition = None
    for k in keys:
        clause = old[k].eqNullSafe(new[k])
        condition = clause if condition is None else condition & clause
    joined = old.join(new, condition, "full_outer").select(
        *[F.coalesce(new[k], old[k]).alias(k) for k in keys], "_old", "_new"
    )
    action = (
        F.when(F.col("_new").isNull(), F.lit("delete"))
        .when(F.col("_old").isNull(), F.lit("insert"))
        .when(F.col("_old").eqNullSafe(F.col("_new")), F.lit("same"))
        .otherwise(F.lit("update"))
    )
    classified = joined.withColumn("action", action)
    merged = classified.where(F.col("action") != "delete").select(
        *keys,
        *[
            F.when(F.col("action") == "same", F.col(f"_old.{v}")).otherwise(F.col(f"_new.{v}")).alias(v)
            for v in values
        ],
    )
    counts = classified.groupBy("action").count()
    return merged, counts


def payer_metrics_upsert(tables: Tables, as_of, cohort: DataFrame, target: SnapshotTable) -> DataFrame:
    """Merge the payer dashboard for ``as_of`` into ``target`` by key.

    New keys are inserted, changed rows updated and keys no longer reported
    deleted; the merged contents are committed as a whole, so an interrupted
    run leaves no partial or repeated keys. Returns the table's rows.
    """
    start, end = year_to_date(as_of)
    result = payer_metrics(tables, cohort, start, end).select(*METRIC_COLUMNS)
    current = target.read() if target.exists() else None
    merged, _ = merge_by_key(current, result, PAYER_KEY)
    target.replace(merged.select(*METRIC_COLUMNS))
    return target.read()


def client_daily_report_csv_export(tables: Tables, start, end, path: str, payout_success_status: int = 2) -> DataFrame:
    """Write the daily report as a CSV folder with a header, read it back and check it.

    Raises :class:`ExportMismatchError` when the rows read back differ.
    Returns the rows read back.
    """
    report = client_daily_report(tables, start, end, payout_success_status)
    checkpoint_dir(report.sparkSession)
    report = report.checkpoint()
    write_csv(report, path)
    spark = report.sparkSession
    reloaded = read_csv(spark, path, schemas.CLIENT_DAILY_REPORT)
    if not same_rows(report, reloaded):
        raise ExportMismatchError(f"CSV export at {path} does not read back as written")
    return reloaded


def client_daily_report_restartable(
    spark: SparkSession, tables: Tables, start, end, path: str, stop_after: int | None = None
) -> DataFrame:
    """Build the daily report into a table partitioned by ``processing_date``.

    Each day is committed on its own; a stopped run resumes with the days
    not yet committed, and days outside the period are never touched.
    Returns the table's rows within the period.
    """
    first, last = dates.check_period(start, end)
    report = client_daily_report(tables, first, last)
    table = DayPartitionedTable(spark, path, "processing_date", schemas.CLIENT_DAILY_REPORT)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    table.write_days(report, days, f"client_daily_report_{first}_{last}", stop_after)
    return table.read_days(first, last)


def invoice_daily_extract(
    spark: SparkSession, source: DataFrame, start, end, path: str, stop_after: int | None = None
) -> DataFrame:
    """Copy pay-ins of whole days ``start`` to ``end`` into a table partitioned by ``day``.

    Only the days in the range are replaced, one committed unit per day, so
    re-runs and overlapping runs neither duplicate nor lose rows, and rows
    that arrived late are picked up by re-running their day. Returns the
    table's rows for the range. For an operational database, pass a source
    read with :func:`paylens.sources.jdbc.read_table` and ``time_column``,
    which reads it in one query per day range.
    """
    first, last = dates.check_period(start, end)
    rows = source.where(dates.in_period("created_at", first, last)).withColumn("day", dates.day_of("created_at"))
    schema = T.StructType([*schemas.INVOICE.fields, T.StructField("day", T.DateType())])
    table = DayPartitionedTable(spark, path, "day", schema)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    table.write_days(rows, days, f"invoice_extract_{first}_{last}", stop_after)
    return table.read_days(first, last)


def merchant_research_run(spark: SparkSession, tables: Tables, start, end, folder: str) -> DataFrame:
    """The merchant research run: daily report as CSV, rejected-ticket causes, period summary.

    Writes ``client_daily_report`` (CSV with a header, checked by reading
    back) and ``rejected_ticket_causes`` (CSV) into a fresh run folder under
    ``folder`` and returns the period summary.
    """
    first, last = dates.check_period(start, end)
    run = f"{folder.rstrip('/')}/run={dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    daily = client_daily_report_csv_export(tables, first, last, f"{run}/client_daily_report")
    write_csv(rejected_ticket_causes(tables, first, last).coalesce(1), f"{run}/rejected_ticket_causes")
    return client_period_summary(daily)
