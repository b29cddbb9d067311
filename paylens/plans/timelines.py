"""Reports that follow orders, payers and balances through time.

Ordered work over a key that may hold a large share of all rows (an order with
very many tickets, a payer with very many pay-ins) is split by time slots:
rows are ordered within a slot, and only one row per slot is ordered across
slots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens import schemas
from paylens.functions import dates
from paylens.functions.failure_causes import NOT_FAILED_LABEL, SUCCESS_STATUS, failure_cause
from paylens.functions.measures import count_where, ratio, sum_where, zero_if_null
from paylens.operators.orders import PAYIN, PAYOUT, unified_orders
from paylens.operators.tickets import parsed_tickets
from paylens.sources.tables import Tables

EVENTS = ("order_created", "appeal_created", "appeal_updated", "ticket_created")
_HOUR = 3_600_000_000
_MINUTE = 60_000_000


def active_payer_changes(
    invoice: DataFrame, previous, as_of, success_days: int = 30, recent_days: int = 7
) -> DataFrame:
    """Payers active on exactly one of two dates: ``joined`` by ``as_of`` or ``left`` since ``previous``.

    A payer is active on a date with a successful pay-in in the ``success_days``
    before it or any in the ``recent_days`` before it, that day included.
    ``last_payin_at`` and ``last_success_at`` are its last ones up to ``as_of``.
    """
    before, now = dates.to_date(previous, "previous"), dates.to_date(as_of, "as_of")
    if before >= now:
        raise ValueError(f"previous {before} is not before as_of {now}")
    success = F.col("status_id") == SUCCESS_STATUS

    def active(day: dt.date) -> Column:
        in_success_days = dates.in_period("created_at", day - dt.timedelta(days=success_days), day)
        in_recent_days = dates.in_period("created_at", day - dt.timedelta(days=recent_days), day)
        return count_where((success & in_success_days) | in_recent_days) > 0

    # Reported payers have a pay-in since the first date's window; only a last success can be older.
    oldest = before - dt.timedelta(days=max(success_days, recent_days))
    rows = invoice.where(
        F.col("payer_id").isNotNull()
        & (F.col("created_at") < dates.midnight(now + dt.timedelta(days=1)))
        & (success | dates.since("created_at", oldest))
    )
    payers = rows.groupBy("payer_id").agg(
        active(before).alias("_before"),
        active(now).alias("_now"),
        F.max("created_at").alias("last_payin_at"),
        F.max(F.when(success, F.col("created_at"))).alias("last_success_at"),
    )
    return payers.where(F.col("_before") != F.col("_now")).select(
        F.col("payer_id").cast("string").alias("payer_id"),
        F.when(F.col("_now"), F.lit("joined")).otherwise(F.lit("left")).alias("change"),
        "last_payin_at",
        "last_success_at",
    )


def client_daily_balance(tables: Tables) -> DataFrame:
    """Successful pay-ins minus successful pay-outs of each client and currency up to each day.

    Days without such orders give no row. The running sum orders one row per day.
    """
    orders = unified_orders(tables).where(
        F.col("is_success") & F.col("amount").isNotNull() & F.col("created_at").isNotNull()
    )
    daily = orders.groupBy("client_id", "currency", dates.day_of("created_at").alias("day")).agg(
        zero_if_null(sum_where(F.col("order_type") == PAYIN, F.col("amount")), schemas.MONEY_SUM).alias("payin_amount"),
        zero_if_null(sum_where(F.col("order_type") == PAYOUT, F.col("amount")), schemas.MONEY_SUM).alias("payout_amount"),
    )
    so_far = Window.partitionBy("client_id", "currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("payin_amount") - F.col("payout_amount")
    return daily.withColumn("balance", F.sum(change).over(so_far).cast("decimal(38,5)"))


def failed_payin_recovery(invoice: DataFrame, start, end, within_hours: int = 24) -> DataFrame:
    """Failed pay-ins of a period followed by a success of the same payer at the same client.

    One row per client and failure cause. A failure is recovered by a later
    success at most ``within_hours`` away, also one after the period's end.
    """
    first, last = dates.check_period(start, end, allow_reversed=True)
    keys = ["payer_id", "client_id"]
    known = F.col("payer_id").isNotNull() & F.col("client_id").isNotNull()
    reach = last + dt.timedelta(days=-(-within_hours // 24))
    at = dates.epoch_micros("created_at")
    rows = invoice.where(dates.in_period("created_at", first, reach) & known).select(
        *keys,
        at.alias("at"),
        F.floor(at / _HOUR).alias("hour"),
        F.when(F.col("status_id") == SUCCESS_STATUS, at).alias("success_at"),
        F.when(dates.in_period("created_at", first, last), failure_cause()).alias("failed_cause"),
    )
    failed = F.col("failed_cause") != NOT_FAILED_LABEL
    rows = rows.where(F.col("success_at").isNotNull() | failed)

    # Newest first, so that everything before a row in its window is later in time.
    later_in_hour = Window.partitionBy(*keys, "hour").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    later_hours = Window.partitionBy(*keys).orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*keys, "hour").agg(F.min("success_at").alias("_first"))
    hours = hours.select(*keys, "hour", F.min("_first").over(later_hours).alias("_next_hours"))
    failures = rows.withColumn("_next", F.min("success_at").over(later_in_hour)).where(failed)
    waited = F.coalesce("_next", "_next_hours") - F.col("at")
    waits = failures.join(hours, [*keys, "hour"], "inner").select(
        "client_id", "failed_cause", F.when(waited <= within_hours * _HOUR, waited).alias("_waited")
    )
    counts = waits.groupBy("client_id", "failed_cause").agg(
        F.count(F.lit(1)).alias("failed_payins"),
        F.count("_waited").alias("recovered_payins"),
        (F.avg("_waited") / _MINUTE).alias("avg_minutes"),
    )
    rate = ratio(F.col("recovered_payins"), F.col("failed_payins"))
    return counts.select(
        "client_id", "failed_cause", "failed_payins", "recovered_payins", rate.alias("recovery_rate"), "avg_minutes"
    )


def _events(df: DataFrame, order_id: str, event: str, at: str) -> DataFrame:
    """Events of one kind; the number is the event's place among those of the same time."""
    return df.select(
        F.col(order_id).alias("order_id"),
        F.lit(EVENTS.index(event)).alias("_kind"),
        F.col("id").alias("record_id"),
        F.col(at).alias("event_at"),
    ).where(F.col("order_id").isNotNull() & F.col("event_at").isNotNull())


def order_event_log(tables: Tables) -> DataFrame:
    """Every order's creation, appeals, appeal changes and tickets, numbered in time order.

    An id used by both order types gives both orders the same appeals and
    tickets. Repeated rows are one event; events without a time and those of
    unknown orders are left out.
    """
    orders = tables.invoice.select("id", "created_at", F.lit(PAYIN).alias("order_type")).unionByName(
        tables.withdraw.select("id", "created_at", F.lit(PAYOUT).alias("order_type"))
    )
    tickets = parsed_tickets(tables.ticket.select("id", "ticket_info", "created_at"))
    reactions = (
        _events(tables.appeal, "order_id", "appeal_created", "created_at")
        .unionByName(_events(tables.appeal, "order_id", "appeal_updated", "updated_at"))
        .unionByName(_events(tickets, "order_id", "ticket_created", "created_at"))
        .distinct()
    )
    known = orders.select(F.col("id").alias("order_id"), "order_type").distinct()
    created = orders.select(
        F.col("id").alias("order_id"),
        "order_type",
        F.lit(EVENTS.index("order_created")).alias("_kind"),
        F.col("id").alias("record_id"),
        F.col("created_at").alias("event_at"),
    ).where(F.col("order_id").isNotNull() & F.col("event_at").isNotNull())
    events = created.distinct().unionByName(reactions.join(known, "order_id", "inner"))
    events = events.withColumn("_day", dates.day_of("event_at"))

    order = ["order_id", "order_type"]
    earlier_days = Window.partitionBy(*order).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    within_day = Window.partitionBy(*order, "_day").orderBy("event_at", "_kind", "record_id")
    days = events.groupBy(*order, "_day").agg(F.count(F.lit(1)).alias("_events"))
    days = days.select(*order, "_day", zero_if_null(F.sum("_events").over(earlier_days)).alias("_earlier"))
    numbered = events.withColumn("_place", F.row_number().over(within_day)).join(days, [*order, "_day"], "inner")
    return numbered.select(
        *order,
        (F.col("_earlier") + F.col("_place")).alias("event_no"),
        F.element_at(F.array(*map(F.lit, EVENTS)), F.col("_kind") + 1).alias("event"),
        "record_id",
        "event_at",
    )
