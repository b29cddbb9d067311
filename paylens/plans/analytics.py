"""Analytical reports over orders, tickets and appeals.

Merchant volume by week, month and status; funnel and ticket rates;
payer activity, retention, net flow and concentration; failure causes and
error codes; engine success; latencies of tickets and appeals; anomalies
in daily turnover; and approximate distinct counts and quantiles for very
large volumes.

All reports are aggregations that combine map-side before their shuffle,
so a payer, client or operator holding a large share of the rows does not
load one task. Windows are only used over already-aggregated rows whose
partitions are bounded (days of a period, reasons of a group).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens import schemas
from paylens.functions import dates
from paylens.functions.failure_causes import SUCCESS_STATUS, failure_cause
from paylens.functions.measures import count_where, ratio, sum_where, zero_if_null
from paylens.operators.appeals import latest_appeal_per_order, orders_with_appeals
from paylens.operators.orders import PAYIN, PAYOUT, PAYOUT_SUCCESS_STATUS, orders_in_period, status_names, unified_orders
from paylens.operators.tickets import (
    HANDLED_STATUS,
    REJECT,
    latest_ticket_per_order,
    parsed_tickets,
    per_order,
    ticket_order_ids,
    ticket_outcome_rows,
)
from paylens.plans.merchant_reports import REPORTED_REASONS
from paylens.sources.tables import Tables

FAKE_RECEIPT = dict(REPORTED_REASONS)["reason_fake_receipt"]


def _day_range(spark, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """One row per day from ``start`` to ``end`` (a handful of rows per period)."""
    days = (end - start).days + 1
    return spark.range(max(days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


# Merchant volume


def client_weekly_volume(tables: Tables, start, end) -> DataFrame:
    """Orders, successes, successful amount and issued details per client, currency, type and 7-day week."""
    start, end = dates.check_period(start, end, allow_reversed=True)
    orders = orders_in_period(tables, start, end).withColumn("week", dates.week_index("created_at", start))
    return orders.groupBy("client_id", "currency", "order_type", "week").agg(
        F.count(F.lit(1)).alias("orders"),
        count_where(F.col("is_success")).alias("success_orders"),
        zero_if_null(sum_where(F.col("is_success"), F.col("amount")), schemas.MONEY_SUM).alias("success_amount"),
        count_where(F.col("banking_details_issued")).alias("issued_orders"),
    ).select(
        "client_id", "currency", "order_type", "week", dates.week_start("week", start).alias("week_start"),
        "orders", "success_orders", "success_amount", "issued_orders",
    )


def client_conversion_rates(tables: Tables, start, end) -> DataFrame:
    """Share of orders with issued details and successes per issued order, per client, currency and type."""
    orders = orders_in_period(tables, start, end)
    counts = orders.groupBy("client_id", "currency", "order_type").agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_where(F.col("is_success")).alias("success_orders"),
        count_where(F.col("banking_details_issued")).alias("issued_orders"),
    )
    return counts.select(
        "*",
        ratio(F.col("success_orders"), F.col("issued_orders")).alias("conversion_payment"),
        ratio(F.col("issued_orders"), F.col("total_orders")).alias("conversion_issued"),
    )


def client_currency_monthly_volume(tables: Tables) -> DataFrame:
    """Monthly orders, successes and amounts per client, currency and order type, whole history."""
    orders = unified_orders(tables).withColumn("month", dates.month_of("created_at"))
    return orders.groupBy("client_id", "currency", "order_type", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        count_where(F.col("is_success")).alias("success_orders"),
        zero_if_null(sum_where(F.col("is_success"), F.col("amount")), schemas.MONEY_SUM).alias("success_amount"),
        zero_if_null(F.sum("amount"), schemas.MONEY_SUM).alias("amount"),
    )


def client_status_breakdown(tables: Tables, start, end) -> DataFrame:
    """Orders and amounts per client, order type and status name (NULL for an unlisted status)."""
    orders = unified_orders(tables.within(start, end))
    named = orders.join(status_names(tables), ["order_type", "status_id"], "left")
    return named.groupBy("client_id", "order_type", "status").agg(
        F.count(F.lit(1)).alias("orders"),
        zero_if_null(F.sum("amount"), schemas.MONEY_SUM).alias("amount"),
    )


def client_ticket_rates(tables: Tables, start, end) -> DataFrame:
    """Share of orders that drew at least one support ticket, per client, order type and month."""
    orders = unified_orders(tables.within(start, end))
    ticketed = ticket_order_ids(tables.ticket).select("order_id", F.lit(True).alias("_ticketed"))
    flagged = orders.join(ticketed, "order_id", "left")
    counts = flagged.groupBy("client_id", "order_type", dates.month_of("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        count_where(F.col("_ticketed")).alias("ticketed_orders"),
    )
    return counts.withColumn("ticket_rate", ratio(F.col("ticketed_orders"), F.col("orders")))


def client_appeal_reason_shares(tables: Tables, start, end) -> DataFrame:
    """Distribution of decline reasons over appealed orders per client, currency and order type."""
    orders = unified_orders(tables.within(start, end))
    appealed = orders_with_appeals(tables, orders=orders, start=start, end=end).where(F.col("has_appeal"))
    counts = appealed.groupBy("client_id", "currency", "order_type", "reason").agg(
        F.count(F.lit(1)).alias("appealed_orders")
    )
    group = Window.partitionBy("client_id", "currency", "order_type")
    return counts.withColumn("share", ratio(F.col("appealed_orders"), F.sum("appealed_orders").over(group)))


def engine_success_rates(tables: Tables, start, end) -> DataFrame:
    """Success rate per engine that issued banking details, for pay-ins and pay-outs.

    A pay-out counts once for each distinct engine in its ``engine_ids``.
    """
    tables = tables.within(start, end)
    payin = tables.invoice.where(F.col("engine_id").isNotNull()).select("engine_id", F.lit(PAYIN).alias("order_type"), (F.col("status_id") == SUCCESS_STATUS).alias("ok"))
    engines = F.array_distinct(F.filter(F.col("engine_ids"), lambda e: e.isNotNull()))
    payout = tables.withdraw.select(
        F.explode(engines).alias("engine_id"),
        F.lit(PAYOUT).alias("order_type"),
        (F.col("status_id") == PAYOUT_SUCCESS_STATUS).alias("ok"),
    )
    counts = payin.unionByName(payout).groupBy("engine_id", "order_type").agg(
        F.count(F.lit(1)).alias("orders"), count_where(F.col("ok")).alias("success_orders")
    )
    return counts.withColumn("success_rate", ratio(F.col("success_orders"), F.col("orders")))


# Payers


def daily_active_cohort_size(invoice: DataFrame, start, end, success_days: int = 30, recent_days: int = 7) -> DataFrame:
    """How many payers the active-payer rule selects on each day of a period.

    A pay-in created on day ``c`` keeps its payer active on days ``c`` to
    ``c + recent_days``, or to ``c + success_days`` when it succeeded. Each
    payer's activity spans are made disjoint (a window per payer over at most
    one row per day): a span lasts as long as it or an earlier one reaches,
    but ends where the next one begins. Each adds +1 on its first day and -1
    after its last, and a running sum over the days of the period gives the
    count. No row is expanded per covered day and no distinct count is
    needed.
    """
    start, end = dates.check_period(start, end, allow_reversed=True)
    window_start = start - dt.timedelta(days=max(success_days, recent_days))
    relevant = invoice.where(dates.in_period("created_at", window_start, end) & F.col("payer_id").isNotNull())
    span = F.when(F.col("status_id") == SUCCESS_STATUS, F.lit(success_days)).otherwise(F.lit(recent_days))
    spans = relevant.groupBy("payer_id", dates.day_of("created_at").alias("first_day")).agg(
        F.date_add(F.col("first_day"), F.max(span)).alias("last_day")
    )
    by_payer = Window.partitionBy("payer_id").orderBy("first_day")
    reach = F.max("last_day").over(by_payer.rowsBetween(Window.unboundedPreceding, 0))
    following = F.lead("first_day").over(by_payer)
    disjoint = spans.select("first_day", F.least(F.date_add(reach, 1), following).alias("after"))
    clipped = disjoint.select(
        F.greatest(F.col("first_day"), F.lit(start)).alias("first_day"),
        F.least(F.col("after"), F.date_add(F.lit(end), 1)).alias("after"),
    ).where(F.col("first_day") < F.col("after"))
    change = lambda day, by: F.struct(F.col(day).alias("day"), F.lit(by).alias("change"))
    changes = clipped.select(F.inline(F.array(change("first_day", 1), change("after", -1))))
    per_day = changes.groupBy("day").agg(F.sum("change").alias("change"))
    days = _day_range(invoice.sparkSession, start, end)
    # One row per day of the period: the running sum's window is bounded by the period length.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(per_day, "day", "left").select(
        "day", F.sum(F.coalesce(F.col("change"), F.lit(0))).over(running).cast("long").alias("active_payers")
    )


def weekly_active_payers(invoice: DataFrame, start, end) -> DataFrame:
    """Paying and newly paying payers per 7-day week of a period, empty weeks included.

    A payer is new in the week holding its first successful pay-in ever.
    """
    start, end = dates.check_period(start, end, allow_reversed=True)
    paid = invoice.where((F.col("status_id") == SUCCESS_STATUS) & F.col("payer_id").isNotNull())
    first = paid.groupBy("payer_id").agg(F.min("created_at").alias("first_paid_at"))
    weekly = (
        paid.where(dates.in_period("created_at", start, end))
        .select("payer_id", dates.week_index("created_at", start).alias("week"))
        .distinct()
    )
    flagged = weekly.join(first, "payer_id", "inner").withColumn(
        "is_new", dates.week_index("first_paid_at", start) == F.col("week")
    )
    counts = flagged.groupBy("week").agg(
        F.count(F.lit(1)).alias("paying_payers"), count_where(F.col("is_new")).alias("new_payers")
    )
    weeks = invoice.sparkSession.range(max((end - start).days // 7 + 1, 0)).select(F.col("id").cast("int").alias("week"))
    return weeks.join(counts, "week", "left").select(
        "week",
        dates.week_start("week", start).alias("week_start"),
        zero_if_null(F.col("paying_payers")).alias("paying_payers"),
        zero_if_null(F.col("new_payers")).alias("new_payers"),
    )


def payer_monthly_retention(invoice: DataFrame) -> DataFrame:
    """Monthly retention of paying payers by the month of their first successful pay-in."""
    monthly = (
        invoice.where((F.col("status_id") == SUCCESS_STATUS) & F.col("payer_id").isNotNull())
        .select("payer_id", dates.month_of("created_at").alias("month"))
        .distinct()
    )
    cohorts = monthly.groupBy("payer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        monthly.join(cohorts, "payer_id")
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_payers"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "active_payers",
    )


def payer_net_flow(tables: Tables, start, end) -> DataFrame:
    """Successful pay-ins minus successful pay-outs per payer and currency over a period."""
    orders = orders_in_period(tables, start, end, by_payer=True).where(
        F.col("is_success") & F.col("payer_id").isNotNull() & F.col("amount").isNotNull()
    )
    sums = orders.groupBy("payer_id", "currency").agg(
        zero_if_null(sum_where(F.col("order_type") == PAYIN, F.col("amount")), schemas.MONEY_SUM).alias("payin_amount"),
        zero_if_null(sum_where(F.col("order_type") == PAYOUT, F.col("amount")), schemas.MONEY_SUM).alias(
            "payout_amount"
        ),
    )
    return sums.withColumn("net_amount", (F.col("payin_amount") - F.col("payout_amount")).cast("decimal(29,5)"))


def payer_lifetime_summary(tables: Tables) -> DataFrame:
    """Lifetime activity of each payer per currency across pay-ins and pay-outs."""
    orders = unified_orders(tables, by_payer=True).where(F.col("payer_id").isNotNull())
    return orders.groupBy("payer_id", "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        count_where(F.col("order_type") == PAYIN).alias("payin_orders"),
        count_where(F.col("order_type") == PAYOUT).alias("payout_orders"),
        count_where(F.col("is_success")).alias("success_orders"),
        zero_if_null(sum_where(F.col("is_success"), F.col("amount")), schemas.MONEY_SUM).alias("success_amount"),
        F.count_distinct("client_id").alias("clients"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )


def payer_cross_client_activity(tables: Tables, start, end) -> DataFrame:
    """Payers who ordered at two or more clients within a period, with those clients.

    The client list is bounded by the number of merchants.
    """
    orders = unified_orders(tables.within(start, end), by_payer=True).where(F.col("payer_id").isNotNull())
    per_payer = orders.groupBy("payer_id").agg(
        F.count_distinct("client_id").alias("clients"),
        F.count(F.lit(1)).alias("orders"),
        F.array_sort(F.collect_set("client_id")).alias("client_ids"),
    )
    return per_payer.where(F.col("clients") >= 2)


def payer_concentration(tables: Tables, start, end) -> DataFrame:
    """Share of each client's successful turnover per currency that its largest payer brings.

    Ties between payers go to the smallest payer id in binary text order.
    """
    orders = orders_in_period(tables, start, end, by_payer=True).where(
        F.col("is_success") & F.col("payer_id").isNotNull() & F.col("amount").isNotNull()
    )
    per_payer = orders.groupBy("client_id", "currency", "payer_id").agg(F.sum("amount").alias("payer_amount"))
    top = F.min(F.struct((-F.col("payer_amount")).alias("neg"), F.col("payer_id").alias("payer_id"), F.col("payer_amount").alias("amount")))
    per_client = per_payer.groupBy("client_id", "currency").agg(
        F.sum("payer_amount").alias("success_amount"), top.alias("_top")
    )
    return per_client.select(
        "client_id",
        "currency",
        F.col("success_amount").cast(schemas.MONEY_SUM).alias("success_amount"),
        F.col("_top.payer_id").alias("top_payer_id"),
        F.col("_top.amount").cast(schemas.MONEY_SUM).alias("top_payer_amount"),
        ratio(F.col("_top.amount"), F.col("success_amount")).alias("top_payer_share"),
    )


# Failure causes


def failure_causes_by_client_day(invoice: DataFrame, start, end) -> DataFrame:
    """Daily counts of pay-in failure causes per client, ``not failed`` included."""
    labelled = invoice.where(dates.in_period("created_at", start, end)).select(
        "client_id", dates.day_of("created_at").alias("day"), failure_cause().alias("failed_cause")
    )
    return (
        labelled.where(F.col("failed_cause").isNotNull())
        .groupBy("client_id", "day", "failed_cause")
        .agg(F.count(F.lit(1)).alias("invoices"))
    )


def error_code_frequencies(invoice: DataFrame, start, end) -> DataFrame:
    """How often each error code occurs on failed pay-ins, across how many clients, and its share."""
    failed = invoice.where(
        dates.in_period("created_at", start, end)
        & F.col("status_id").isNotNull()
        & (F.col("status_id") != SUCCESS_STATUS)
        & F.col("error_code").isNotNull()
        & (F.col("error_code") != 0)
    )
    counts = failed.groupBy("error_code").agg(
        F.count(F.lit(1)).alias("invoices"), F.count_distinct("client_id").alias("clients")
    )
    # One row per error code: the share's window spans a bounded set of rows.
    everything = Window.partitionBy(F.lit(0))
    return counts.withColumn("share", ratio(F.col("invoices"), F.sum("invoices").over(everything)))


def appeal_reason_by_failure_cause(tables: Tables, start, end) -> DataFrame:
    """Appealed pay-ins of a period counted by failure cause and decline reason."""
    orders = unified_orders(tables.within(start, end), with_failure_cause=True).where(F.col("order_type") == PAYIN)
    appealed = orders_with_appeals(tables, orders=orders, start=start, end=end).where(F.col("has_appeal"))
    return appealed.groupBy("failed_cause", "reason").agg(F.count(F.lit(1)).alias("orders"))


# Tickets and appeals


def ticket_outcomes_by_client_day(ticket: DataFrame, start, end) -> DataFrame:
    """Handled and rejected tickets and distinct orders per client text and day."""
    rows = ticket_outcome_rows(ticket, start, end)
    return rows.groupBy("client_id", dates.day_of("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("handled_tickets"),
        count_where(F.col("failed_flg") == REJECT).alias("rejected_tickets"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )


def operator_ticket_load(ticket: DataFrame, start, end) -> DataFrame:
    """Distinct tickets, handled tickets and rejected handled tickets per operator and month."""
    assigned = ticket.where(
        dates.in_period("created_at", start, end) & F.col("assigned_to").isNotNull() & (F.col("assigned_to") != 0)
    )
    parsed = parsed_tickets(assigned)
    handled = F.col("status_id") == HANDLED_STATUS
    per_ticket = parsed.groupBy("assigned_to", dates.month_of("created_at").alias("month"), "id").agg(
        count_where(handled).alias("_handled"), count_where(handled & F.col("has_decline_reason")).alias("_rejected")
    )
    known = F.col("id").isNotNull()
    return per_ticket.groupBy("assigned_to", "month").agg(
        F.count("id").alias("tickets"),
        count_where(known & (F.col("_handled") > 0)).alias("handled"),
        count_where(known & (F.col("_rejected") > 0)).alias("rejected"),
    )


def payer_dispute_profile(tables: Tables, start, end) -> DataFrame:
    """How often the payers of a period's orders dispute them, and how often they are turned down.

    One row per payer with an appealed or ticketed order. Each order counts once
    however many appeals and tickets it has; its latest of each decides whether
    the dispute was declined. Tickets count whatever their date.
    """
    start, end = dates.check_period(start, end, allow_reversed=True)
    orders = orders_in_period(tables, start, end, by_payer=True).where(F.col("payer_id").isNotNull()).select("order_id", "payer_id")
    appealed = orders_with_appeals(tables, orders=orders, start=start, end=end)
    latest = latest_ticket_per_order(tables.ticket).select("order_id", "has_decline_reason")
    has_ticket = F.col("has_decline_reason").isNotNull()
    counts = appealed.join(latest, "order_id", "left").groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        count_where(F.col("has_appeal")).alias("appealed_orders"),
        count_where(F.col("reason").isNotNull()).alias("declined_appeals"),
        count_where(F.col("reason") == FAKE_RECEIPT).alias("fake_receipts"),
        count_where(has_ticket).alias("ticketed_orders"),
        count_where(F.col("has_decline_reason")).alias("rejected_tickets"),
        count_where(F.col("has_appeal") | has_ticket).alias("_disputed"),
    )
    disputed = counts.where(F.col("_disputed") > 0)
    return disputed.withColumn("dispute_rate", ratio(F.col("_disputed"), F.col("orders"))).drop("_disputed")


def appeal_resolution_latency(tables: Tables, start, end) -> DataFrame:
    """Resolution time of orders' latest appeals created in a period, per decline reason."""
    latest = latest_appeal_per_order(tables.appeal).where(dates.in_period("created_at", start, end))
    reasons = tables.lookup("appeal_decline_reason_list").select(
        F.col("id").alias("decline_reason_id"), F.col("display_name").alias("reason")
    )
    named = latest.join(reasons, "decline_reason_id", "left")
    hours = dates.hours_between(F.col("created_at"), F.col("updated_at"))
    return named.groupBy("reason").agg(
        F.count(F.lit(1)).alias("appeals"),
        count_where(F.col("updated_at").isNotNull()).alias("resolved"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"),
    )


def ticket_response_latency(tables: Tables, start, end) -> DataFrame:
    """Hours from order creation to its first ticket, per client and order type."""
    orders = unified_orders(tables.within(start, end))
    first = per_order(
        parsed_tickets(tables.ticket.select("ticket_info", "created_at")),
        F.min("created_at").alias("first_ticket"),
    ).where(F.col("first_ticket").isNotNull())
    joined = orders.join(first, "order_id", "inner")
    hours = dates.hours_between(F.col("created_at"), F.col("first_ticket"))
    return joined.groupBy("client_id", "order_type").agg(
        F.count(F.lit(1)).alias("ticketed_orders"), F.avg(hours).alias("avg_hours"), F.max(hours).alias("max_hours")
    )


# Anomalies and approximations


def client_volume_anomalies(tables: Tables, start, end, baseline_days: int = 28, threshold_sd: float = 3.0) -> DataFrame:
    """Days on which a client's successful turnover in a currency jumps far above its recent past.

    Each (client, currency) with a successful order in the period gets one
    amount per day of the period (0 without orders). A day with
    ``baseline_days`` earlier days inside the period is flagged when its
    amount exceeds the mean of those days by more than ``threshold_sd``
    population standard deviations (and the deviation is not 0). The window
    runs per pair over the days of the period, a bounded number of rows.
    """
    start, end = dates.check_period(start, end, allow_reversed=True)
    orders = orders_in_period(tables, start, end).where(F.col("is_success"))
    daily = orders.groupBy("client_id", "currency", dates.day_of("created_at").alias("day")).agg(
        F.sum("amount").alias("day_amount")
    )
    pairs = daily.select("client_id", "currency").distinct()
    series = pairs.select(
        "client_id", "currency", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    ).join(daily, ["client_id", "currency", "day"], "left")
    series = series.withColumn("amount", F.coalesce(F.col("day_amount").cast("double"), F.lit(0.0)))
    past = Window.partitionBy("client_id", "currency").orderBy("day").rowsBetween(-baseline_days, -1)
    scored = series.select(
        "client_id",
        "currency",
        "day",
        "amount",
        F.avg("amount").over(past).alias("baseline_mean"),
        F.stddev_pop("amount").over(past).alias("baseline_sd"),
    )
    first_scored = start + dt.timedelta(days=baseline_days)
    return scored.where(
        (F.col("day") >= F.lit(first_scored))
        & (F.col("baseline_sd") > 0)
        & (F.col("amount") > F.col("baseline_mean") + threshold_sd * F.col("baseline_sd"))
    )


def approx_distinct_payers_by_client_day(tables: Tables, start, end, lg_registers: int = 14) -> DataFrame:
    """Estimated distinct payers per client and day.

    One HyperLogLog sketch of up to ``2 ** lg_registers`` registers (a relative
    error below 1% for 14) is kept per group. It lists the few payers of a small
    group one by one, so such a group takes little memory and is nearly exact.
    """
    orders = unified_orders(tables.within(start, end), by_payer=True).where(F.col("payer_id").isNotNull())
    # Sketches skip empty texts, which are payer ids like any other here.
    payer = F.concat(F.lit("#"), F.col("payer_id"))
    return orders.groupBy("client_id", dates.day_of("created_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(payer, lg_registers)).alias("approx_payers")
    )


def approx_amount_quantiles(tables: Tables, start, end, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 95th percentile of successful amounts per client, currency and type.

    Each estimate is an amount of the group whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    orders = orders_in_period(tables, start, end).where(F.col("is_success") & F.col("amount").isNotNull())
    estimates = orders.groupBy("client_id", "currency", "order_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.95], accuracy).alias("_q"),
    )
    return estimates.select(
        "client_id",
        "currency",
        "order_type",
        "n",
        F.col("_q")[0].cast(schemas.MONEY).alias("p50"),
        F.col("_q")[1].cast(schemas.MONEY).alias("p95"),
    )
