"""Durations worked out by hand or by trying every division; all rows are made up for the tests."""

import datetime as dt
import itertools
import math

import numpy as np

from paylens.plans import episodes
from small_tables import DAY, make_tables, payin, payout


def later(minutes):
    return DAY + dt.timedelta(minutes=minutes)


def test_open_appeals_are_at_risk_but_never_resolved(spark):
    appeals = [
        (1, 10, None, DAY, later(90)),
        (2, 10, None, DAY, later(30)),
        (3, 11, None, DAY, None),
        (4, 11, None, later(60 * 9), later(60 * 8)),
        (5, 99, None, DAY, later(5)),
        (6, 12, None, DAY, later(60 * 10)),
    ]
    tables = make_tables(spark, [payin(10), payin(11)], [payout(12, None)], appeals)
    got = [tuple(r) for r in episodes.appeal_resolution_curve(tables).orderBy("hours").collect()]
    # The open appeal stays at risk until the last time in the table, hour 10.
    assert [row[:4] for row in got] == [(1, 0, 5, 2), (1, 1, 3, 1), (1, 10, 2, 1)]
    assert np.allclose([row[4] for row in got], [0.6, 0.4, 0.2])


def test_attempts_join_up_over_midnight_until_paid_or_paused(spark):
    times = [0, 20, 50, 81, 60 * 11 + 50, 60 * 12 + 10, 60 * 12 + 15]
    states = [3, None, 3, 2, 3, 2, 3]
    rows = [payin(k, status=s, engine=k % 2 or None, at=later(t)) for k, (t, s) in enumerate(zip(times, states))]
    rows += [payin(50, payer=None), payin(51, client=None), payin(52, client=2)]
    got = episodes.payin_attempt_sessions(make_tables(spark, rows).invoice).orderBy("first_order_id").collect()
    assert [(r.first_order_id, r.attempts, r.engines, r.is_paid, r.minutes) for r in got] == [
        (0, 3, 1, False, 50.0),
        (3, 1, 1, True, 0.0),
        (4, 2, 1, True, 20.0),
        (6, 1, 0, False, 0.0),
        (52, 1, 1, True, 0.0),
    ]


def worth(orders, successes, starts, penalty):
    total = -penalty * (len(starts) - 1)
    for a, b in zip(starts, [*starts[1:], len(orders)]):
        n, s = sum(orders[a:b]), sum(successes[a:b])
        total += sum(x * math.log(x / n) for x in (s, n - s) if x)
    return total


def test_periods_are_the_best_of_all_divisions():
    random = np.random.default_rng(4)
    for _ in range(60):
        orders = random.integers(1, 30, random.integers(1, 11))
        successes = random.binomial(orders, random.choice([0.1, 0.5, 0.9], len(orders)))
        places = range(1, len(orders))
        divisions = [(0, *cuts) for k in range(len(orders)) for cuts in itertools.combinations(places, k)]
        values = {d: worth(orders.tolist(), successes.tolist(), d, 3.0) for d in divisions}
        top = max(values.values())
        found = tuple(episodes.success_periods(orders, successes, 3.0))
        assert values[found] > top - 1e-6
        assert len(found) == min(len(d) for d, value in values.items() if value > top - 1e-9)


def test_an_outage_is_a_fall_below_half(spark):
    rate = [9] * 5 + [1] * 4 + [8] * 5
    rows = [
        payin(100 * hour + k, status=2 if k < good else 3, at=later(60 * hour + k))
        for hour, good in enumerate(rate)
        for k in range(10)
    ]
    tables = make_tables(spark, rows, [payout(9999, [5, 5, None, 6], status=4), payout(9998, None)])
    got = episodes.engine_outages(tables).orderBy("engine_id", "order_type", "period_no").collect()
    assert [(r.engine_id, r.order_type, r.period_no, r.orders, r.success_orders, r.is_outage) for r in got] == [
        (5, "payin", 1, 50, 45, False),
        (5, "payin", 2, 40, 4, True),
        (5, "payin", 3, 50, 40, False),
        (5, "payout", 1, 1, 1, False),
        (6, "payout", 1, 1, 1, False),
    ]
    assert (got[1].start_hour, got[1].end_hour) == (later(300), later(480))
