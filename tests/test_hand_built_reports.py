"""Reports and jobs over a few rows made up for the tests, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from paylens import schemas
from paylens.plans import data_quality, jobs, merchant_reports, payer_dashboard
from paylens.sources.files import read_csv, write_csv
from paylens.sources.snapshots import SnapshotTable
from small_tables import DAY, make_tables, payin, payout


def test_daily_report_and_its_engines(spark):
    tables = make_tables(
        spark,
        [payin(1), payin(2, status=3, engine=None), payin(3, engine=6, at=DAY - dt.timedelta(days=1))],
        [payout(4, [5, 6, 5]), payout(5, []), payout(6, None, status=4)],
        [(1, 1, 2, DAY, None)],
    )
    measures = ["order_type", "processing_date", "orders_count", "count_get_engine", "orders_count_success"]
    measures += ["amount_success", "amount", "count_appeal", "reason_fake_receipt"]
    daily = merchant_reports.client_daily_report(tables, "2025-06-10", "2025-06-10").select(*measures).collect()
    day = DAY.date()
    assert {tuple(row)[2:]: tuple(row)[1] for row in daily} == {
        (2, 1, 1, Decimal("10.00000"), Decimal("20.00000"), 1, 1): day,
        (3, 2, 2, Decimal("8.00000"), Decimal("12.00000"), 0, 0): day,
    }
    by_engine = merchant_reports.client_daily_report_by_engine(tables, "2025-06-10", "2025-06-10")
    counts = {(r.engine_id, r.amount): (r.orders_count, r.count_get_engine, r.count_appeal) for r in by_engine.collect()}
    assert counts == {
        (5, Decimal("10.00000")): (1, 1, 1),
        (5, Decimal("4.00000")): (1, 1, 0),
        (6, Decimal("4.00000")): (1, 1, 0),
    }


def test_trailing_period_counts_only_its_days(spark):
    old, first = DAY - dt.timedelta(days=31), dt.datetime(2025, 5, 11)
    tables = make_tables(spark, [payin(1), payin(2, at=first), payin(3, at=old)])
    cohort = payer_dashboard.cohort_from_ids(spark, [7])
    row = payer_dashboard.payer_metrics(tables, cohort, *payer_dashboard.trailing_period("2025-06-10")).first()
    assert (row.total_orders, row.first_order_date) == (2, first)
    assert payer_dashboard.trailing_period("2025-01-10")[0] == dt.date(2024, 12, 11)


def test_resumed_extract_keeps_rows_another_run_picked_up(spark, scratch_dir):
    days = [payin(k, at=dt.datetime(2025, 6, k, 9)) for k in range(1, 6)]
    source = make_tables(spark, days).invoice
    path = scratch_dir + "/extract"
    jobs.invoice_daily_extract(spark, source, "2025-06-01", "2025-06-05", path, stop_after=2)
    later = make_tables(spark, [*days, payin(9, at=dt.datetime(2025, 6, 4, 9))]).invoice
    jobs.invoice_daily_extract(spark, later, "2025-06-03", "2025-06-05", path)
    resumed = jobs.invoice_daily_extract(spark, later, "2025-06-01", "2025-06-05", path)
    assert sorted(row.id for row in resumed.collect()) == [1, 2, 3, 4, 5, 9]


def test_extract_empties_a_day_without_rows(spark, scratch_dir):
    path = scratch_dir + "/extract"
    both = make_tables(spark, [payin(1), payin(2, at=DAY + dt.timedelta(days=1))]).invoice
    jobs.invoice_daily_extract(spark, both, "2025-06-10", "2025-06-11", path)
    left = jobs.invoice_daily_extract(spark, both.where("id = 2"), "2025-06-10", "2025-06-11", path)
    assert [row.id for row in left.collect()] == [2]


def test_dashboard_refuses_a_cohort_of_another_day(spark, scratch_dir):
    tables = make_tables(spark, [payin(1)])
    cohort, target = SnapshotTable(spark, scratch_dir + "/cohort"), SnapshotTable(spark, scratch_dir + "/dashboard")
    jobs.active_payers_refresh(tables, "2025-06-10", cohort)
    with pytest.raises(ValueError, match="refresh it first"):
        jobs.payer_metrics_refresh(tables, "2025-06-11", cohort, target)
    assert jobs.payer_metrics_refresh(tables, "2025-06-10", cohort, target).count() == 1


def test_csv_keeps_texts_that_look_like_the_null_mark(spark, scratch_dir):
    rows = [(text,) for text in ("\\N", "\\\\N", None, "", "N", "a\\N")]
    df = spark.createDataFrame(rows, "name string")
    write_csv(df, scratch_dir + "/csv")
    assert {r.name for r in read_csv(spark, scratch_dir + "/csv", df.schema).collect()} == {text for (text,) in rows}


def test_names_match_letter_by_letter(spark):
    clients = [(1, "ΟΔΟΣ"), (2, " οδοσ"), (3, "İx"), (4, "ix"), (5, "other")]
    found = data_quality.client_name_collisions(spark.createDataFrame(clients, "id bigint, name string"))
    assert {tuple(row.client_ids) for row in found.collect()} == {(1, 2), (3, 4)}


def test_warehouse_refresh_reports_each_load(spark, scratch_dir):
    tables = make_tables(
        spark,
        [payin(1), payin(2), payin(2), payin(3, at=None)],
        [payout(4, None)],
        tickets=[(20, '{"orderID":1}', 4, 1, DAY), (20, '{"orderID":1}', 4, 1, DAY), (21, "no document", 4, 1, DAY)],
    )
    raw = {name: tables.table(name) for name in ("invoice", "withdraw", "ticket", "appeal")}
    expected = {("invoice", 4, 1, 3), ("withdraw", 1, 1, 0), ("ticket", 3, 3, 1), ("appeal", 0, 0, 0)}
    for _ in range(2):
        report = jobs.warehouse_refresh(spark, raw, tables, "2025-06-10", scratch_dir)
        assert {tuple(row) for row in report.collect()} == expected
        dashboard = SnapshotTable(spark, f"{scratch_dir}/info_about_payers").read()
        assert [(r.payer_id, r.order_type, r.total_orders, r.tickets_count) for r in dashboard.collect()] == [
            ("7", "payin", 1, 1)
        ]
    with pytest.raises(Exception):
        jobs.warehouse_refresh(spark, {**raw, "appeal": raw["appeal"].drop("id")}, tables, "2025-06-11", scratch_dir)
    assert SnapshotTable(spark, f"{scratch_dir}/top_payers").label() == "2025-06-10"
