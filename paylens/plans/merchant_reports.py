"""Merchant reports: the daily report, its period roll-up and failure causes
behind rejected support tickets.

The daily report has one row per client, client name, currency, order type
and day of order creation, with order volume, successes, issued banking
details, appeals, and one count for each of the eight reported decline
reasons of the orders' latest appeals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens import schemas
from paylens.functions import dates
from paylens.functions.failure_causes import SUCCESS_STATUS, failure_cause
from paylens.functions.json import integer_text
from paylens.functions.measures import count_where, sum_where, zero_if_null
from paylens.operators.appeals import orders_with_appeals
from paylens.operators.orders import PAYIN, orders_in_period, unified_orders
from paylens.operators.tickets import REJECT, ticket_outcomes
from paylens.sources.tables import Tables

# The eight reported decline reasons: output column and the reason name it
# counts, compared exactly.
REPORTED_REASONS = (
    ("reason_not_a_receipt", "Изображение не является чеком"),
    ("reason_fake_receipt", "Поддельный чек"),
    ("reason_wrong_datetime", "Неправильная дата/время"),
    ("reason_details_mismatch", "Не совпадают реквизиты"),
    ("reason_other_recipient", "Другой получатель"),
    ("reason_statement_requested", "Запросите, пожалуйста, выписку"),
    ("reason_auto_declined", "Автоотклонение"),
    ("reason_duplicate_receipt", "Повторный чек"),
)
REASON_COLUMNS = tuple(name for name, _ in REPORTED_REASONS)

DAILY_KEY = ("client_id", "client_name", "currency", "order_type", "processing_date")
SUMMARY_KEY = ("client_id", "currency", "order_type")


def _daily_measures(tables: Tables, orders: DataFrame, start, end, payout_success_status: int, *keys: str) -> DataFrame:
    """The report's measures per ``keys``, client, client name, currency, order type and day."""
    rows = orders_with_appeals(tables, orders=orders, start=start, end=end)
    succeeded = ((F.col("order_type") == PAYIN) & (F.col("status_id") == SUCCESS_STATUS)) | (
        (F.col("order_type") != PAYIN) & (F.col("status_id") == payout_success_status)
    )
    report = rows.groupBy(
        *keys, "client_id", "client_name", "currency", "order_type", dates.day_of("created_at").alias("processing_date")
    ).agg(
        F.count(F.lit(1)).alias("orders_count"),
        count_where(F.col("banking_details_issued")).alias("count_get_engine"),
        count_where(succeeded).alias("orders_count_success"),
        sum_where(succeeded, F.col("amount")).cast(schemas.MONEY_SUM).alias("amount_success"),
        F.sum("amount").cast(schemas.MONEY_SUM).alias("amount"),
        count_where(F.col("has_appeal")).alias("count_appeal"),
        count_where(F.col("reason").isNotNull()).alias("count_reject_appeals"),
        *[count_where(F.col("reason") == F.lit(text)).alias(name) for name, text in REPORTED_REASONS],
    )
    return report.select(*keys, *schemas.CLIENT_DAILY_REPORT.fieldNames())


def client_daily_report(tables: Tables, start, end, payout_success_status: int = 2) -> DataFrame:
    """Daily merchant report over whole days ``start`` to ``end``.

    Days without orders give no row; a NULL client name is its own group.
    ``amount_success`` is NULL for a group without successful orders.
    ``payout_success_status`` is the pay-out status counted as a success.
    Raises ``ValueError`` for an unreadable date or a start after the end.
    """
    start, end = dates.check_period(start, end)
    orders = orders_in_period(tables, start, end, payout_success_status)
    return _daily_measures(tables, orders, start, end, payout_success_status)


def client_daily_report_by_engine(tables: Tables, start, end, payout_success_status: int = 2) -> DataFrame:
    """The daily merchant report for each engine that issued banking details.

    A pay-out counts in full for each of its engines, once even if an engine
    is listed twice; orders without an engine are left out.
    """
    start, end = dates.check_period(start, end)
    orders = unified_orders(tables.within(start, end), payout_success_status, with_engines=True)
    orders = orders.withColumn("engine_id", F.explode("engines"))
    return _daily_measures(tables, orders.drop("engines"), start, end, payout_success_status, "engine_id")


def client_period_summary(daily: DataFrame) -> DataFrame:
    """Roll the daily report up to one row per client, currency and order type.

    Groups with a NULL key are left out; the client name is ignored. A sum of
    only NULLs is 0, so a client with only failed orders has
    ``amount_success`` 0.
    """
    keyed = daily.where(
        F.col("client_id").isNotNull() & F.col("currency").isNotNull() & F.col("order_type").isNotNull()
    )
    return keyed.groupBy(*SUMMARY_KEY).agg(
        zero_if_null(F.sum("orders_count")).alias("orders_count"),
        zero_if_null(F.sum("orders_count_success")).alias("orders_count_success"),
        zero_if_null(F.sum("amount_success"), schemas.MONEY_TOTAL).alias("amount_success"),
        zero_if_null(F.sum("amount"), schemas.MONEY_TOTAL).alias("amount"),
        zero_if_null(F.sum("count_appeal")).alias("count_appeal"),
        *[zero_if_null(F.sum(name)).alias(name) for name in REASON_COLUMNS],
    )


def invoice_failure_causes(invoice: DataFrame) -> DataFrame:
    """Every pay-in with its failure cause: ``order_id, status_id, error_code, failed_cause``."""
    return invoice.select(
        F.col("id").alias("order_id"), "status_id", "error_code", failure_cause().alias("failed_cause")
    )


def failed_coded_invoices(invoice: DataFrame) -> DataFrame:
    """Pay-ins that failed with a code: ``error_code, order_id, failed_cause``.

    Status neither NULL nor 2, error code neither NULL nor 0.
    """
    failed = invoice.where(
        F.col("status_id").isNotNull()
        & (F.col("status_id") != SUCCESS_STATUS)
        & F.col("error_code").isNotNull()
        & (F.col("error_code") != 0)
    )
    return failed.select("error_code", F.col("id").alias("order_id"), failure_cause().alias("failed_cause"))


def failed_invoice_causes(tables: Tables, start, end) -> DataFrame:
    """Failure causes of the failed, coded pay-ins that handled tickets of the period name.

    Returns ``error_code, order_id, failed_cause`` for pay-ins whose id is
    the order id of a :func:`~paylens.operators.tickets.ticket_outcomes` row,
    whose status is neither NULL nor 2 and whose error code is neither NULL
    nor 0.
    """
    ids = (
        ticket_outcomes(tables.ticket, start, end)
        .select(integer_text(F.col("order_id")).alias("order_id"))
        .where(F.col("order_id").isNotNull())
        .distinct()
    )
    return failed_coded_invoices(tables.invoice).join(ids, "order_id", "left_semi").select(
        "error_code", "order_id", "failed_cause"
    )


def rejected_ticket_causes(tables: Tables, start, end, ordered: bool = True) -> DataFrame:
    """How often each failure cause lies behind rejected handled tickets of a period.

    Every rejected ticket row counts (exported copies and several tickets of
    one order each count); tickets whose order is no failed, coded pay-in
    carry no cause and are not counted. Most frequent first.

    Rejected tickets are a subset of the period's handled tickets, so they
    are joined to the failed, coded pay-ins directly: the tickets are read
    and parsed once.
    """
    start, end = dates.check_period(start, end)
    rejected = (
        ticket_outcomes(tables.ticket, start, end)
        .where(F.col("failed_flg") == REJECT)
        .select(integer_text(F.col("order_id")).alias("order_id"))
    )
    causes = failed_coded_invoices(tables.invoice).select("order_id", "failed_cause")
    counted = (
        rejected.join(causes, "order_id", "inner")
        .where(F.col("failed_cause").isNotNull())
        .groupBy("failed_cause")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counted.orderBy(F.desc("count"), F.asc("failed_cause")) if ordered else counted
