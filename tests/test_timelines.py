"""Timelines, balances and disputes over a few rows made up for the tests, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from paylens.plans import analytics, timelines
from small_tables import DAY, make_tables, payin, payout

HOUR = dt.timedelta(hours=1)


def rows(df):
    return sorted(tuple(row) for row in df.collect())


def test_active_payer_changes(spark):
    june, july = DAY, DAY + dt.timedelta(days=40)
    old = june - dt.timedelta(days=100)
    invoice = make_tables(
        spark,
        [
            payin(1, payer=1, at=june),
            payin(2, payer=2, at=july, status=3),
            payin(3, payer=2, at=old),
            payin(4, payer=3, at=june),
            payin(5, payer=3, at=july),
            payin(6, payer=4, at=july + dt.timedelta(days=1)),
            payin(7, payer=None, at=july),
            payin(8, payer=5, at=june - dt.timedelta(days=8), status=3),
        ],
    ).invoice
    changes = timelines.active_payer_changes(invoice, june.date(), july.date())
    assert rows(changes) == [("1", "left", june, june), ("2", "joined", july, old)]
    with pytest.raises(ValueError):
        timelines.active_payer_changes(invoice, july.date(), july.date())


def test_client_daily_balance(spark):
    later = DAY + dt.timedelta(days=3)
    tables = make_tables(
        spark,
        [payin(1), payin(2, status=3), payin(3, at=later), payin(4, client=99)],
        [payout(5, None, status=4, amount="25.00000"), payout(6, None, status=2)],
    )
    ten, none = Decimal("10.00000"), Decimal("0.00000")
    assert rows(timelines.client_daily_balance(tables)) == [
        (1, "EUR", DAY.date(), ten, Decimal("25.00000"), Decimal("-15.00000")),
        (1, "EUR", later.date(), ten, none, Decimal("-5.00000")),
    ]


def test_failed_payin_recovery_takes_the_next_success_within_a_day(spark):
    def failed(id, at, **other):
        return (*payin(id, status=3, at=at, **other)[:7], None, "no such text", at)

    start = DAY.replace(hour=0)
    invoice = make_tables(
        spark,
        [
            failed(1, start, engine=None),
            failed(2, start + HOUR / 2, engine=None),
            payin(3, at=start + HOUR / 2),
            payin(4, at=start + 5 * HOUR),
            failed(5, start + 5 * HOUR, engine=None),
            payin(6, at=start + 29 * HOUR),
            failed(7, start + 6 * HOUR, engine=None, payer=8),
            payin(8, payer=8, client=2, at=start + 7 * HOUR),
            payin(9, payer=8, at=start + 30 * HOUR + dt.timedelta(microseconds=1)),
        ],
    ).invoice
    (row,) = timelines.failed_payin_recovery(invoice, start.date(), start.date()).collect()
    assert (row.client_id, row.failed_payins, row.recovered_payins, row.recovery_rate) == (1, 4, 3, 0.75)
    assert row.avg_minutes == pytest.approx((30 + 270 + 24 * 60) / 3)


def ticket(id, info, at):
    return (id, info, 4, 1, at)


def test_order_event_log_numbers_events_across_days(spark):
    day = dt.timedelta(days=1)
    tables = make_tables(
        spark,
        [payin(1), payin(2, at=None)],
        [payout(1, None, at=DAY + day)],
        [(10, 1, 2, DAY, DAY + 2 * day), (11, 77, 2, DAY, None)],
        [ticket(20, '{"orderID":"1"}', DAY - day), ticket(20, '{"orderID":1}', DAY - day), ticket(21, '{"orderID":2}', DAY)],
    )
    log = rows(timelines.order_event_log(tables))
    assert [r for r in log if r[1] == "payin"] == [
        (1, "payin", 1, "ticket_created", 20, DAY - day),
        (1, "payin", 2, "order_created", 1, DAY),
        (1, "payin", 3, "appeal_created", 10, DAY),
        (1, "payin", 4, "appeal_updated", 10, DAY + 2 * day),
        (2, "payin", 1, "ticket_created", 21, DAY),
    ]
    assert [r[3] for r in log if r[1] == "payout"] == ["ticket_created", "appeal_created", "order_created", "appeal_updated"]


def test_payer_dispute_profile(spark):
    tables = make_tables(
        spark,
        [payin(1), payin(2), payin(3), payin(4), payin(5, payer=9), payin(6, payer=None)],
        appeals=[(10, 1, 2, DAY, None), (11, 1, None, DAY - HOUR, None), (12, 2, None, DAY, None), (13, 6, 2, DAY, None)],
        tickets=[
            ticket(20, '{"orderID":1,"appealDeclineReasonID":3}', DAY),
            ticket(21, '{"orderID":3,"appealDeclineReasonID":3}', DAY - HOUR),
            ticket(22, '{"orderID":3,"appealDeclineReasonID":null}', DAY + 90 * 24 * HOUR),
        ],
    )
    profile = analytics.payer_dispute_profile(tables, DAY.date(), DAY.date())
    assert rows(profile) == [("7", 4, 2, 1, 1, 2, 1, 0.75)]
