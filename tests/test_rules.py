"""Hand-built cases for the rules the reports depend on."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paylens import schemas
from paylens.functions import dates
from paylens.functions.failure_causes import error_code_label, error_code_labels, failure_cause
from paylens.operators.appeals import latest_appeal_per_order
from paylens.operators.tickets import latest_ticket_per_order


def test_label_table_has_one_label_per_code_and_leaves_out_2009():
    codes = [code for code, _ in error_code_labels()]
    assert len(codes) == 185 == len(set(codes))
    assert 2009 not in codes
    assert dict(error_code_labels())[101] == "Rejected by client blacklist rule"


def test_failure_cause_rules_in_order(spark):
    cases = [
        ((2, 101, None, 1), None),
        ((None, 101, None, 1), None),
        ((3, 101, None, 1), "Rejected by client blacklist rule"),
        ((3, 3091, None, 1), "Client Amount Below Limit"),
        ((3, 1001, None, 1), "Internal error"),
        ((3, 2009, "a suspicious request", 1), "Suspicious Request"),
        ((3, 2009, None, 1), "Order Expired"),
        ((3, None, "requests limit exceeded hardly", 1), "Requests limit exceeded"),
        ((3, None, "temporarily blocked for exceeded card spam", 1), "Temporarily blocked for exceeded spam"),
        ((3, None, "ip is in Form blacklist", 1), "IP is in Form Blacklist"),
        ((3, 9999, "SUSPICIOUS REQUEST", 1), "not failed"),
        ((5, None, None, None), "No available engines"),
        ((4, None, None, None), "Internal Error"),
        ((3, None, None, None), "Unknown Reason"),
        ((3, 0, None, None), "Unknown Reason"),
        ((1, None, None, None), "not failed"),
    ]
    rows = [(i, *inputs) for i, (inputs, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "i int, status_id int, error_code int, fail_cause string, engine_id bigint")
    got = dict(df.select("i", failure_cause().alias("c")).collect())
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]
    looked_up = df.select("i", error_code_label(F.col("error_code")).alias("l")).collect()
    assert dict(looked_up)[0] == "Rejected by client blacklist rule"


def test_latest_ticket_rules(spark):
    t = dt.datetime
    # Made-up tickets covering ties, missing times and unusable order ids.
    rows = [
        (1, '{"orderID":1}', t(2025, 2, 1)),
        (2, '{"orderID":"1","appealDeclineReasonID":3}', t(2025, 2, 1)),
        (3, '{"orderID":2}', t(2025, 1, 5)),
        (4, '{"orderID":2}', None),
        (5, '{"orderID":3}', t(2025, 1, 2)),
        (6, '{"orderID":3,"appealDeclineReasonID":null}', t(2025, 2, 10)),
        (7, '{"clientID":5}', t(2025, 1, 3)),
        (8, '{"orderID":null}', t(2025, 1, 3)),
        (9, '{"orderID":0}', t(2025, 1, 3)),
        (10, '{"orderID":"0"}', t(2025, 1, 3)),
        (11, '{"orderID":"x"}', t(2025, 1, 3)),
        (12, '{"orderID":" 5 "}', t(2025, 1, 3)),
        (13, '{"orderID":5', t(2025, 1, 4)),
        (14, None, t(2025, 1, 4)),
    ]
    ticket = spark.createDataFrame(rows, "id bigint, ticket_info string, created_at timestamp_ntz")
    everything = {r.order_id: r for r in latest_ticket_per_order(ticket).collect()}
    assert set(everything) == {1, 2, 3, 5}
    assert everything[1].has_decline_reason is True
    assert everything[2].created_at is None
    assert everything[3].has_decline_reason is False
    january = {r.order_id for r in latest_ticket_per_order(ticket, "2025-01-01", "2025-01-31").collect()}
    assert january == {5}


def test_latest_appeal_prefers_changed_time_then_larger_id(spark):
    t = dt.datetime
    rows = [
        (1, 10, 1, t(2025, 1, 1), t(2025, 1, 5)),
        (2, 10, 2, t(2025, 1, 4), None),
        (3, 20, 1, t(2025, 1, 1), t(2025, 1, 2)),
        (4, 20, 2, t(2025, 1, 2), None),
        (5, 30, None, t(2025, 1, 1), None),
    ]
    appeal = spark.createDataFrame(rows, schemas.APPEAL)
    got = {r.order_id: r.id for r in latest_appeal_per_order(appeal).collect()}
    assert got == {10: 1, 20: 4, 30: 5}


def test_repair_date(spark):
    cases = [
        ("2025-02-30", dt.date(2025, 2, 28)),
        ("2024-02-31", dt.date(2024, 2, 29)),
        ("2025-04-00", dt.date(2025, 4, 30)),
        ("2025-6-1", dt.date(2025, 6, 1)),
        ("2025-13-01", None),
        ("not a date", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "i int, s string")
    got = dict(df.select("i", dates.repair_date("s").alias("d")).collect())
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


def test_period_is_whole_days_and_half_open(spark):
    t = dt.datetime
    rows = [(t(2025, 1, 7, 23, 59, 59, 500000),), (t(2025, 1, 8),), (t(2024, 12, 31, 23, 59, 59),)]
    df = spark.createDataFrame(rows, "created_at timestamp_ntz")
    kept = df.where(dates.in_period("created_at", "2025-01-01", "2025-01-07"))
    assert kept.select(dates.week_index("created_at", "2025-01-01").alias("w")).collect()[0].w == 0
    assert kept.count() == 1
    assert df.where(dates.in_period("created_at", "2025-01-07", "2025-01-01")).count() == 0


def test_reversed_period_raises_for_reports():
    import pytest

    with pytest.raises(ValueError):
        dates.check_period("2025-02-01", "2025-01-01")
    with pytest.raises(ValueError):
        dates.check_period("2025-02-30", "2025-03-01")


def test_decimal_amounts_stay_exact(spark):
    df = spark.createDataFrame([(Decimal("0.10000"),), (Decimal("0.20000"),)], "amount decimal(18,5)")
    assert df.agg(F.sum("amount")).collect()[0][0] == Decimal("0.30000")
