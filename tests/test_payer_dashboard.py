"""Payer dashboard cases on tiny hand-built tables."""

import datetime as dt
from decimal import Decimal

from paylens import schemas
from paylens.plans.payer_dashboard import active_payers, payer_metrics, payer_order_stats
from paylens.sources.tables import Tables


# Every order, ticket and merchant below is made up for the test.


def _tables(spark, invoices, withdraws=(), tickets=()):
    frames = {
        "invoice": spark.createDataFrame(list(invoices), schemas.INVOICE),
        "withdraw": spark.createDataFrame(list(withdraws), schemas.WITHDRAW),
        "ticket": spark.createDataFrame(list(tickets), schemas.TICKET),
        "appeal": spark.createDataFrame([], schemas.APPEAL),
        "client": spark.createDataFrame([(1, "Shop"), (2, None)], schemas.CLIENT),
        "currency_list": spark.createDataFrame([(1, "RUB")], schemas.CURRENCY_LIST),
        "invoice_status_list": spark.createDataFrame([(2, "success")], schemas.INVOICE_STATUS_LIST),
        "withdraw_status_list": spark.createDataFrame([(4, "success")], schemas.WITHDRAW_STATUS_LIST),
        "appeal_decline_reason_list": spark.createDataFrame([], schemas.APPEAL_DECLINE_REASON_LIST),
    }
    return Tables.from_frames(frames)


def _invoice(i, payer, status, engine, when, client=1, amount="10.00000"):
    return (i, payer, client, 1, status, Decimal(amount), engine, None, None, when)


def test_cohort_bounds(spark):
    t = dt.datetime
    invoices = [
        _invoice(1, 11, 2, 1, t(2025, 8, 1)),
        _invoice(2, 12, 3, 1, t(2025, 8, 23, 23, 0)),
        _invoice(3, 13, 3, 1, t(2025, 8, 24)),
        _invoice(4, None, 3, 1, t(2025, 8, 30)),
    ]
    got = {r.payer_id for r in active_payers(_tables(spark, invoices).invoice, "2025-08-31").collect()}
    assert got == {"11", "13", None}


def test_success_without_engine_gives_null_payment_conversion(spark):
    invoices = [_invoice(1, 11, 2, None, dt.datetime(2025, 1, 3))]
    tables = _tables(spark, invoices)
    cohort = spark.createDataFrame([("11",), ("11",)], "payer_id string")
    (row,) = payer_metrics(tables, cohort, "2025-01-01", "2025-01-31").collect()
    assert row.banking_details_issued_count == 0
    assert row.conversion_payment is None
    assert row.conversion_issued == 0.0
    assert row.total_orders == 1 and row.amount_success == Decimal("10.00000")


def test_tickets_count_only_in_weeks_with_orders_unless_period_scope(spark):
    invoices = [_invoice(1, 11, 2, 1, dt.datetime(2025, 1, 7))]
    tickets = [(100, '{"orderID":1}', 4, 1, dt.datetime(2025, 1, 8))]
    tables = _tables(spark, invoices, tickets=tickets)
    cohort = spark.createDataFrame([("11",)], "payer_id string")
    (weekly,) = payer_metrics(tables, cohort, "2025-01-01", "2025-01-31").collect()
    (period,) = payer_metrics(tables, cohort, "2025-01-01", "2025-01-31", ticket_scope="period").collect()
    assert weekly.tickets_count == 0
    assert period.tickets_count == 1


def test_shared_order_id_credits_both_order_types(spark):
    when = dt.datetime(2025, 1, 2)
    invoices = [_invoice(7, 11, 2, 1, when)]
    withdraws = [(7, '{"payerInfo":{"userID":"11"}}', 1, 1, 4, Decimal("5.00000"), [1], when)]
    tickets = [(100, '{"orderID":7,"appealDeclineReasonID":2}', 4, 1, dt.datetime(2025, 1, 3))]
    tables = _tables(spark, invoices, withdraws, tickets)
    cohort = spark.createDataFrame([("11",)], "payer_id string")
    rows = {r.order_type: r for r in payer_metrics(tables, cohort, "2025-01-01", "2025-01-31").collect()}
    assert set(rows) == {"payin", "payout"}
    assert all(r.tickets_count == 1 and r.count_rejected_tickets == 1 for r in rows.values())


def test_unnamed_client_is_left_out(spark):
    invoices = [_invoice(1, 11, 2, 1, dt.datetime(2025, 1, 3), client=2)]
    tables = _tables(spark, invoices)
    cohort = spark.createDataFrame([("11",)], "payer_id string")
    assert payer_metrics(tables, cohort, "2025-01-01", "2025-01-31").count() == 0


def test_conversion_rates_and_cohort_from_ids(spark):
    from paylens.plans.payer_dashboard import cohort_from_ids, conversion_rates

    metrics = spark.createDataFrame([(4, 3, 0), (4, 3, 2)], "total_orders long, success_orders long, banking_details_issued_count long")
    rows = conversion_rates(metrics).orderBy("banking_details_issued_count").collect()
    assert rows[0].conversion_payment is None and rows[0].conversion_issued == 0.0
    assert rows[1].conversion_payment == 1.5 and rows[1].conversion_issued == 0.5
    assert sorted(r.payer_id for r in cohort_from_ids(spark, [11, "12"]).collect()) == ["11", "12"]


def test_min_orders_counts_qualifying_pay_ins(spark):
    t = dt.datetime
    invoices = [
        _invoice(1, 11, 2, 1, t(2025, 8, 20)),
        _invoice(2, 11, 3, 1, t(2025, 8, 30)),
        _invoice(3, 12, 3, 1, t(2025, 8, 30)),
    ]
    got = {r.payer_id for r in active_payers(_tables(spark, invoices).invoice, "2025-08-31", min_orders=2).collect()}
    assert got == {"11"}


def test_upsert_after_an_interrupted_run_holds_exactly_the_result(spark, scratch_dir):
    import pytest
    from pyspark.sql import functions as F

    from paylens.plans.jobs import payer_metrics_upsert
    from paylens.sources.snapshots import SnapshotTable

    t = dt.datetime
    invoices = [_invoice(1, 11, 2, 1, t(2025, 3, 1)), _invoice(2, 12, 2, 1, t(2025, 3, 2))]
    tables = _tables(spark, invoices)
    target = SnapshotTable(spark, f"{scratch_dir}/dashboard")
    cohort = spark.createDataFrame([("11",), ("12",)], "payer_id string")
    first = payer_metrics_upsert(tables, "2025-08-31", cohort, target)
    assert first.count() == 2
    broken = first.withColumn("payer_id", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception):
        target.replace(broken)
    smaller = spark.createDataFrame([("11",)], "payer_id string")
    after = payer_metrics_upsert(tables, "2025-08-31", smaller, target)
    assert [r.payer_id for r in after.collect()] == ["11"]
    assert payer_metrics_upsert(tables, "2025-08-31", smaller, target).count() == 1


def test_daily_cohort_size_matches_brute_force(spark):
    from paylens.plans.analytics import daily_active_cohort_size

    t = dt.datetime
    # Made-up pay-ins: overlapping and adjacent activity spans, a payer-less order.
    invoices = [
        _invoice(1, 11, 2, 1, t(2025, 1, 1, 5)),
        _invoice(2, 11, 3, 1, t(2025, 1, 20)),
        _invoice(3, 11, 3, 1, t(2025, 2, 10)),
        _invoice(4, 12, 3, 1, t(2025, 1, 3)),
        _invoice(5, 12, 3, 1, t(2025, 1, 11)),
        _invoice(6, None, 2, 1, t(2025, 1, 4)),
        _invoice(7, 13, 2, 1, t(2024, 12, 20)),
    ]
    got = dict(daily_active_cohort_size(_tables(spark, invoices).invoice, "2025-01-01", "2025-02-20").collect())
    for offset in range(51):
        day = dt.date(2025, 1, 1) + dt.timedelta(days=offset)
        active = {
            payer
            for _, payer, _, _, status, _, _, _, _, created in invoices
            if payer is not None
            and created.date() <= day
            and created.date() >= day - dt.timedelta(days=30 if status == 2 else 7)
        }
        assert got[day] == len(active), day


def test_equally_successful_payers_come_in_order(spark):
    # With a total order, many equal counts are sorted in many tasks instead of one.
    invoices = [_invoice(i, 100 + i * 37 % 80, 2 + i % 2, 1, dt.datetime(2025, 1, 7)) for i in range(80)]
    cohort = spark.createDataFrame([(str(100 + i),) for i in range(80)], "payer_id string")
    rows = payer_order_stats(_tables(spark, invoices), cohort, "2025-01-01", "2025-01-31").collect()
    assert len(rows) == 80 and rows == sorted(rows, key=lambda r: (-r.success_orders, r.payer_id))
