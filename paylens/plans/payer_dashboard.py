"""Active-payer cohort and the year-to-date payer dashboard.

The cohort holds payers with a successful pay-in in the last 30 days or any
pay-in in the last 7. The dashboard reports, per cohort payer, currency,
client name and order type: order counts, successful amount, issued banking
details, the first and last order, tickets attributed through each order's
latest ticket, and two funnel ratios.

Tickets are attributed per 7-day week: a payer key's tickets count only in
weeks where that key also has cohort orders (``ticket_scope="week"``).
``ticket_scope="period"`` attributes them over the whole period instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens import schemas
from paylens.functions import dates
from paylens.functions.measures import count_where, ratio, sum_where, zero_if_null
from paylens.functions.failure_causes import SUCCESS_STATUS
from paylens.operators.orders import orders_in_period, raw_orders, unified_orders, with_names
from paylens.operators.tickets import latest_ticket_per_order, ticket_order_ids
from paylens.sources.tables import Tables

PAYER_KEY = ("payer_id", "currency", "client_name", "order_type")

METRIC_COLUMNS = (
    *PAYER_KEY,
    "total_orders",
    "success_orders",
    "amount_success",
    "banking_details_issued_count",
    "last_order_date",
    "first_order_date",
    "tickets_count",
    "count_rejected_tickets",
    "conversion_payment",
    "conversion_issued",
)


def recent_invoices(tables: Tables, as_of, success_days: int = 30, recent_days: int = 7) -> DataFrame:
    """The pay-ins that decide who is active at ``as_of``; of a table partitioned by day only their days are read."""
    return tables.within(dates.to_date(as_of, "as_of") - dt.timedelta(days=max(success_days, recent_days))).invoice


def active_payer_rows(invoice: DataFrame, as_of, success_days: int = 30, recent_days: int = 7) -> DataFrame:
    """``payer_id`` of every pay-in that makes its payer active at ``as_of``."""
    day = dates.to_date(as_of, "as_of")
    success_since = day - dt.timedelta(days=success_days)
    recent_since = day - dt.timedelta(days=recent_days)
    recent = ((F.col("status_id") == SUCCESS_STATUS) & dates.since("created_at", success_since)) | dates.since(
        "created_at", recent_since
    )
    return invoice.where(recent).select(F.col("payer_id").cast("string").alias("payer_id"))


def active_payers(
    invoice: DataFrame,
    as_of,
    success_days: int = 30,
    recent_days: int = 7,
    min_orders: int = 1,
) -> DataFrame:
    """Payers with a successful pay-in since ``as_of - success_days`` or any since ``as_of - recent_days``.

    Cut-offs are midnights and there is no upper bound. ``payer_id`` is the
    decimal text of the pay-in's payer; qualifying pay-ins without a payer
    give one NULL row. Only pay-ins are read. With ``min_orders`` above 1 a
    payer needs that many qualifying pay-ins.
    """
    payers = active_payer_rows(invoice, as_of, success_days, recent_days)
    if min_orders <= 1:
        return payers.distinct()
    return payers.groupBy("payer_id").count().where(F.col("count") >= min_orders).select("payer_id")


def _members(cohort: DataFrame) -> DataFrame:
    return cohort.select(F.col("payer_id").cast("string").alias("payer_id")).where(F.col("payer_id").isNotNull())


def payer_order_stats(tables: Tables, cohort: DataFrame, start, end, ordered: bool = True) -> DataFrame:
    """Six order measures per payer key and 7-day week, for a cohort within a period.

    ``cohort`` is a DataFrame with a ``payer_id`` text column (repeats do not
    matter). Orders are aggregated before they are matched with it, so a payer
    with very many orders is combined where they are read. ``banking_details_issued_count`` is NULL when no order had
    details issued. With ``ordered`` the rows come most successful first, equally successful ones by their key: most rows
    have the same few success counts, which alone could not be dealt over more than a few tasks.
    """
    start, end = dates.check_period(start, end, allow_reversed=True)
    orders = orders_in_period(tables, start, end, by_payer=True).withColumn("week", dates.week_index("created_at", start))
    stats = orders.groupBy(*PAYER_KEY, "week").agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_where(F.col("is_success")).alias("success_orders"),
        zero_if_null(sum_where(F.col("is_success"), F.col("amount")), schemas.MONEY_SUM).alias("amount_success"),
        F.nullif(count_where(F.col("banking_details_issued")), F.lit(0)).alias("banking_details_issued_count"),
        F.max("created_at").alias("last_order_date"),
        F.min("created_at").alias("first_order_date"),
    )
    stats = stats.join(_members(cohort), "payer_id", "left_semi")
    return stats.orderBy(F.desc("success_orders"), *PAYER_KEY, "week") if ordered else stats


def order_owners(tables: Tables) -> DataFrame:
    """Orders named by any ticket: ``order_id, payer_id, currency, client_name, order_type``.

    No date, cohort or payer filter; an id used by both order types gives
    both rows.
    """
    owners = unified_orders(tables, by_payer=True).select("order_id", "payer_id", "currency", "client_name", "order_type")
    return owners.join(ticket_order_ids(tables.ticket), "order_id", "left_semi")


def payer_ticket_stats(tables: Tables, start, end) -> DataFrame:
    """Ticket and rejected-ticket counts per payer key and 7-day week of the ticket.

    Each order's latest ticket (chosen over all history, kept when it falls
    in the period) is credited to every order with that id, in both order
    tables. Rows with a NULL key are dropped; there is no cohort filter.
    """
    start, end = dates.check_period(start, end, allow_reversed=True)
    latest = latest_ticket_per_order(tables.ticket, start, end)
    # Names are attached to the orders that have a ticket; all others are shuffled with their ids alone.
    owners = raw_orders(tables, by_payer=True).select("order_id", "order_type", "payer_id", "client_id", "currency_id")
    owned = latest.join(owners.where(F.col("payer_id").isNotNull()), "order_id", "inner")
    joined = with_names(owned, tables).withColumn("week", dates.week_index("created_at", start))
    keyed = joined.where(F.col("currency").isNotNull() & F.col("client_name").isNotNull())
    return keyed.groupBy(*PAYER_KEY, "week").agg(
        F.count(F.lit(1)).alias("tickets_count"),
        count_where(F.col("has_decline_reason")).alias("count_rejected_tickets"),
    )


def conversion_rates(metrics: DataFrame) -> DataFrame:
    """Add the two funnel ratios to per-key order counts.

    ``conversion_payment`` = successes per order with issued banking details
    (NULL when none were issued; may exceed 1), ``conversion_issued`` =
    share of orders with issued details.
    """
    return metrics.withColumns(
        {
            "conversion_payment": ratio(F.col("success_orders"), F.col("banking_details_issued_count")),
            "conversion_issued": ratio(F.col("banking_details_issued_count"), F.col("total_orders")),
        }
    )


def cohort_from_ids(spark, payer_ids) -> DataFrame:
    """A cohort DataFrame from payer ids held in a Python collection."""
    return spark.createDataFrame([(None if p is None else str(p),) for p in payer_ids], "payer_id string")


def _finish(metrics: DataFrame) -> DataFrame:
    kept = metrics.where(
        F.col("payer_id").isNotNull()
        & F.col("currency").isNotNull()
        & F.col("client_name").isNotNull()
        & F.col("order_type").isNotNull()
        & (F.col("success_orders") > 0)
    )
    return conversion_rates(kept).select(*METRIC_COLUMNS)


def payer_metrics(tables: Tables, cohort: DataFrame, start, end, ticket_scope: str = "week") -> DataFrame:
    """Order, ticket and conversion metrics per cohort payer key over a period.

    Rows with a NULL key or without a successful order are left out; clients
    sharing a name merge. ``conversion_payment`` is NULL when no order had
    banking details issued and may exceed 1.
    """
    if ticket_scope not in ("week", "period"):
        raise ValueError(f"ticket_scope must be 'week' or 'period', not {ticket_scope!r}")
    start, end = dates.check_period(start, end, allow_reversed=True)
    stats = payer_order_stats(tables, cohort, start, end, ordered=False)
    tickets = payer_ticket_stats(tables, start, end)
    order_measures = [
        F.sum("total_orders").alias("total_orders"),
        F.sum("success_orders").alias("success_orders"),
        zero_if_null(F.sum("amount_success"), schemas.MONEY_SUM).alias("amount_success"),
        zero_if_null(F.sum("banking_details_issued_count")).alias("banking_details_issued_count"),
        F.max("last_order_date").alias("last_order_date"),
        F.min("first_order_date").alias("first_order_date"),
    ]
    ticket_measures = [
        zero_if_null(F.sum("tickets_count")).alias("tickets_count"),
        zero_if_null(F.sum("count_rejected_tickets")).alias("count_rejected_tickets"),
    ]
    if ticket_scope == "week":
        # The cohort join leaves the orders dealt by payer. Tickets dealt alike meet them by grouping, which unlike a
        # join on the whole key moves neither again. Each side has one row per key and week, so max takes its value.
        both = stats.unionByName(tickets.repartition("payer_id"), allowMissingColumns=True)
        measures = [F.max(c).alias(c) for c in both.columns if c not in (*PAYER_KEY, "week")]
        weeks = both.groupBy(*PAYER_KEY, "week").agg(*measures).where(F.col("total_orders").isNotNull())
        metrics = weeks.groupBy(*PAYER_KEY).agg(*order_measures, *ticket_measures)
    else:
        period_stats = stats.groupBy(*PAYER_KEY).agg(*order_measures)
        period_tickets = tickets.groupBy(*PAYER_KEY).agg(
            F.sum("tickets_count").alias("tickets_count"),
            F.sum("count_rejected_tickets").alias("count_rejected_tickets"),
        )
        metrics = period_stats.join(period_tickets, list(PAYER_KEY), "left").select(
            *PAYER_KEY,
            *[c for c in period_stats.columns if c not in PAYER_KEY],
            zero_if_null(F.col("tickets_count")).alias("tickets_count"),
            zero_if_null(F.col("count_rejected_tickets")).alias("count_rejected_tickets"),
        )
    return _finish(metrics)


def year_to_date(as_of) -> tuple[dt.date, dt.date]:
    """1 January of ``as_of``'s year to ``as_of``."""
    day = dates.to_date(as_of, "as_of")
    return dt.date(day.year, 1, 1), day


def trailing_period(as_of, days: int = 30) -> tuple[dt.date, dt.date]:
    """``days`` before ``as_of`` to ``as_of``."""
    day = dates.to_date(as_of, "as_of")
    return day - dt.timedelta(days=days), day
