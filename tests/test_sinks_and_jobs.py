"""Writes that must keep every value, survive failures and resume."""

import datetime as dt
import shutil
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from data_folder import data_root
from paylens import schemas
from paylens.plans import analytics, jobs
from paylens.plans.jobs import merge_by_key
from paylens.plans.payer_dashboard import active_payers
from paylens.sources.files import read_csv, same_rows, write_csv
from paylens.sources.snapshots import DayPartitionedTable, SnapshotTable
from paylens.sources.tables import SchemaMismatchError, Tables, conform
from paylens.streaming import queries as streaming
from paylens.streaming.changelog import ChangeLogTable


def _report_row(name, day, amount):
    counts = [1] * 8
    return (1, name, "RUB", 1, 1, 1, amount, amount, 0, 0, *counts, "payin", day)


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    day = dt.date(2025, 6, 1)
    # Merchant names made up for the test, each awkward for CSV in its own way.
    names = ['Shop, "Best"', "line\nbreak", "  padded  ", "", None, "ООО «Вектор»", "emoji 🚀", "x" * 5000]
    rows = [_report_row(n, day, Decimal("1.50000")) for n in names]
    rows.append(_report_row("no amount", day, None))
    report = spark.createDataFrame(rows, schemas.CLIENT_DAILY_REPORT)
    write_csv(report, f"{scratch_dir}/export")
    back = read_csv(spark, f"{scratch_dir}/export", schemas.CLIENT_DAILY_REPORT)
    assert same_rows(report, back)
    header = next(p for p in Path(scratch_dir, "export").glob("part-*.csv")).read_text(encoding="utf-8").splitlines()[0]
    assert header.split(",")[0] == "client_id"


def test_failed_replacement_leaves_previous_snapshot(spark, scratch_dir):
    table = SnapshotTable(spark, f"{scratch_dir}/snapshot")
    first = spark.createDataFrame([("1",), ("2",)], "payer_id string")
    table.replace(first)
    failing = spark.range(3).select(F.when(F.col("id") < 5, F.raise_error(F.lit("boom"))).cast("string").alias("payer_id"))
    with pytest.raises(Exception):
        table.replace(failing)
    assert sorted(r.payer_id for r in table.read().collect()) == ["1", "2"]
    table.replace(spark.createDataFrame([("3",)], "payer_id string"))
    assert [r.payer_id for r in table.read().collect()] == ["3"]


def test_day_partitioned_table_resumes_and_leaves_other_days(spark, scratch_dir):
    schema = "v long, day date"
    path = f"{scratch_dir}/by_day"
    outside = spark.createDataFrame([(99, dt.date(2025, 5, 1))], schema)
    outside.write.partitionBy("day").parquet(path)
    days = [dt.date(2025, 6, d) for d in range(1, 6)]
    rows = spark.createDataFrame([(i * 10 + k, d) for i, d in enumerate(days) for k in range(3)], schema)
    table = DayPartitionedTable(spark, path, "day", rows.schema)
    assert len(table.write_days(rows, days, "run", stop_after=2)) == 2
    assert len(table.write_days(rows, days, "run")) == 3
    got = table.read()
    assert got.count() == 16
    assert got.where(F.col("day") == dt.date(2025, 5, 1)).count() == 1
    assert table.read_days(days[0], days[-1]).groupBy("day").count().where("count != 3").count() == 0
    assert len(table.write_days(rows, days, "run")) == 5
    assert table.read().count() == 16


def test_merge_by_key_classifies_changes(spark):
    current = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], "k string, v long")
    result = spark.createDataFrame([("b", 2), ("c", 1), ("d", 1)], "k string, v long")
    merged, counts = merge_by_key(current, result, ["k"])
    assert sorted(tuple(r) for r in merged.collect()) == [("b", 2), ("c", 1), ("d", 1)]
    assert dict(tuple(r) for r in counts.collect()) == {"insert": 1, "update": 1, "delete": 1, "same": 1}


def test_declared_schema_is_enforced(spark):
    wrong = spark.createDataFrame([("x", 1)], "id string, name string")
    with pytest.raises(SchemaMismatchError):
        conform(wrong, schemas.CLIENT, "client")
    missing = spark.createDataFrame([(1,)], "id long")
    with pytest.raises(SchemaMismatchError):
        conform(missing, schemas.CLIENT, "client")
    narrower = spark.createDataFrame([(1, "a")], "id int, name string")
    assert conform(narrower, schemas.CLIENT).schema == schemas.CLIENT


def test_stream_resumes_without_losing_or_repeating_rows(spark, scratch_dir):
    source = str(data_root() / "sf0.01")
    invoice = spark.read.parquet(f"{source}/invoice.parquet")
    parts = f"{scratch_dir}/parts"
    invoice.repartition(4).write.parquet(parts)
    files = sorted(Path(parts).glob("part-*.parquet"))
    incoming = Path(scratch_dir, "incoming")
    incoming.mkdir()
    table = ChangeLogTable(spark, f"{scratch_dir}/table", ["day", "failed_cause"])
    checkpoint = f"{scratch_dir}/checkpoint"
    for batch in (files[:2], files[2:]):
        for f in batch:
            shutil.copy(f, incoming / f.name)
        stream = streaming.table_stream(spark, str(incoming), "invoice", files_per_batch=1)
        streaming.run_to_table(streaming.failure_cause_counts(stream), table, checkpoint)
    got = table.read()
    want = analytics.failure_causes_by_client_day(invoice, "1900-01-01", "2100-01-01")
    want = want.groupBy("day", "failed_cause").agg(F.sum("invoices").alias("invoices"))
    assert same_rows(got.select("day", "failed_cause", "invoices"), want)


def test_stream_cohort_equals_batch_cohort(spark, scratch_dir):
    source = str(data_root() / "sf0.01")
    stream = streaming.table_stream(spark, source, "invoice", pattern="invoice.parquet")
    table = ChangeLogTable(spark, f"{scratch_dir}/cohort", ["payer_id"])
    streaming.run_to_table(streaming.active_payer_stream(stream, "2025-08-31"), table, f"{scratch_dir}/ck", "append")
    batch = active_payers(Tables.from_folder(spark, source).invoice, "2025-08-31")
    assert same_rows(table.read(), batch)


def test_restartable_report_equals_report(spark, scratch_dir):
    tables = Tables.from_folder(spark, str(data_root() / "sf0.01"))
    path = f"{scratch_dir}/daily"
    with_stop = jobs.client_daily_report_restartable(spark, tables, "2025-06-01", "2025-06-10", path, stop_after=4)
    assert with_stop.select("processing_date").distinct().count() <= 4
    finished = jobs.client_daily_report_restartable(spark, tables, "2025-06-01", "2025-06-10", path)
    from paylens.plans.merchant_reports import client_daily_report

    assert same_rows(finished, client_daily_report(tables, "2025-06-01", "2025-06-10"))


def test_snapshot_counts_rows_while_writing(spark, scratch_dir):
    table = SnapshotTable(spark, f"{scratch_dir}/counted")
    table.replace(spark.range(7).select(F.col("id").cast("string").alias("payer_id")))
    assert table.last_row_count == 7


def test_parameterized_sql_over_tables(spark):
    tables = Tables.from_folder(spark, str(data_root() / "sf0.01"))
    text = "SELECT COUNT(*) AS n FROM invoice WHERE CAST(payer_id AS STRING) = :payer AND status_id = :status"
    (row,) = tables.sql(spark, text, payer="4242424", status=2).collect()
    want = tables.invoice.where((F.col("payer_id") == 4242424) & (F.col("status_id") == 2)).count()
    assert row.n == want > 0


def test_day_range_predicates_cover_whole_days():
    from paylens.sources.jdbc import day_range_predicates

    clauses = day_range_predicates("created_at", "2025-01-30", "2025-02-02", days_per_range=2)
    assert clauses == [
        "created_at >= TIMESTAMP '2025-01-30 00:00:00' AND created_at < TIMESTAMP '2025-02-01 00:00:00'",
        "created_at >= TIMESTAMP '2025-02-01 00:00:00' AND created_at < TIMESTAMP '2025-02-03 00:00:00'",
    ]
    with pytest.raises(ValueError):
        day_range_predicates("created_at", "2025-02-02", "2025-01-30")


def test_stream_keeps_newer_ticket_when_older_arrives_later(spark, scratch_dir):
    import datetime as dt

    from paylens.operators.tickets import decode_latest_ticket, latest_ticket_keys

    # Made-up tickets: the newer one arrives first, an older declined one later.
    incoming = f"{scratch_dir}/tickets"
    newer = [(1, '{"orderID":42}', 4, 7, dt.datetime(2025, 3, 2))]
    older = [(2, '{"orderID":42,"appealDeclineReasonID":1}', 4, 7, dt.datetime(2025, 3, 1))]
    table = ChangeLogTable(spark, f"{scratch_dir}/latest", ["order_id"])
    for i, rows in enumerate((newer, older)):
        spark.createDataFrame(rows, schemas.TICKET).write.parquet(f"{incoming}/ticket_{i}.parquet.d")
        for f in Path(f"{incoming}/ticket_{i}.parquet.d").glob("part-*.parquet"):
            shutil.copy(f, Path(incoming) / f"ticket-{i}-{f.name}")
        stream = streaming.table_stream(spark, incoming, "ticket", pattern="ticket-*.parquet")
        streaming.run_to_table(latest_ticket_keys(stream), table, f"{scratch_dir}/ck")
    (row,) = decode_latest_ticket(table.read()).collect()
    assert row.order_id == 42 and row.created_at == dt.datetime(2025, 3, 2) and row.has_decline_reason is False


def test_daily_extract_reruns_pick_up_late_rows_once(spark, scratch_dir):
    import datetime as dt

    def invoice(i, day, hour=12):
        return (i, 1, 1, 1, 2, Decimal("1.00000"), 1, None, None, dt.datetime(2025, 1, day, hour))

    # Made-up pay-ins over five days; a late one for day 3 arrives before the second run.
    first = spark.createDataFrame([invoice(i, d) for i, d in enumerate([1, 2, 3, 4, 5], start=1)], schemas.INVOICE)
    path = f"{scratch_dir}/extract"
    jobs.invoice_daily_extract(spark, first, "2025-01-01", "2025-01-05", path)
    late = first.unionByName(spark.createDataFrame([invoice(99, 3, 23)], schemas.INVOICE))
    rows = jobs.invoice_daily_extract(spark, late, "2025-01-02", "2025-01-04", path)
    assert sorted(r.id for r in rows.collect()) == [2, 3, 4, 99]
    everything = DayPartitionedTable(spark, path, "day").read()
    assert sorted(r.id for r in everything.collect()) == [1, 2, 3, 4, 5, 99]


def test_change_log_compaction_keeps_the_current_rows(spark, scratch_dir):
    table = ChangeLogTable(spark, f"{scratch_dir}/changes", ["k"])
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long"), 0)
    table.write_batch(spark.createDataFrame([("a", 2)], "k string, v long"), 1)
    table.write_batch(spark.createDataFrame([("a", 2)], "k string, v long"), 1)
    before = sorted(map(tuple, table.read().collect()))
    assert before == [("a", 2), ("b", 1)]
    assert table.compact() == 1
    table.write_batch(spark.createDataFrame([("b", 5), ("c", 1)], "k string, v long"), 2)
    assert sorted(map(tuple, table.read().collect())) == [("a", 2), ("b", 5), ("c", 1)]


def test_ingest_quarantines_unkeyed_untimed_and_repeated_rows(spark, scratch_dir):
    import datetime as dt

    from paylens.plans import ingest

    when = dt.datetime(2025, 1, 2)
    # Made-up raw pay-ins: one good, one without id, one without time, two sharing an id.
    rows = [
        (1, 10, 1, 1, 2, Decimal("1.00000"), 1, None, None, when),
        (None, 10, 1, 1, 2, Decimal("1.00000"), 1, None, None, when),
        (2, 10, 1, 1, 2, Decimal("1.00000"), 1, None, None, None),
        (3, 10, 1, 1, 2, Decimal("1.00000"), 1, None, None, when),
        (3, 11, 1, 1, 3, Decimal("2.00000"), 1, None, None, when),
    ]
    raw = spark.createDataFrame(rows, schemas.INVOICE)
    accepted = ingest.invoice_ingest(spark, raw, scratch_dir)
    assert [r.id for r in accepted.collect()] == [1]
    quarantined = SnapshotTable(spark, f"{scratch_dir}/invoice_quarantine").read().collect()
    reasons = sorted(((r.id is not None, r.id or 0, r.reason) for r in quarantined))
    assert reasons == [(False, 0, "null_id"), (True, 2, "null_created_at"), (True, 3, "duplicate_id"), (True, 3, "duplicate_id")]


def test_ticket_ingest_keeps_every_row_and_copies_unreadable_ones(spark, scratch_dir):
    import datetime as dt

    from paylens.plans import ingest

    when = dt.datetime(2025, 1, 2)
    # Made-up ticket exports, including a repeated row and a broken document.
    rows = [
        (1, '{"orderID":5,"clientID":"7","appealDeclineReasonID":2}', 4, 1, when),
        (1, '{"orderID":5,"clientID":"7","appealDeclineReasonID":2}', 4, 1, when),
        (2, '{"orderID":', 4, 1, when),
        (3, None, 4, 1, when),
    ]
    typed = ingest.ticket_ingest(spark, spark.createDataFrame(rows, schemas.TICKET), scratch_dir)
    got = sorted((r.id, r.order_id, r.client_ref, r.has_decline_reason) for r in typed.collect())
    assert got == [(1, 5, "7", True), (1, 5, "7", True), (2, None, None, False), (3, None, None, False)]
    quarantined = SnapshotTable(spark, f"{scratch_dir}/ticket_quarantine").read()
    assert sorted(r.id for r in quarantined.collect()) == [2, 3]
