"""Pay-in and pay-out orders in one shape.

Both order types become rows of ``order_id, order_type, payer_id, client_id,
client_name, currency, status_id, amount, banking_details_issued,
is_success, created_at``. Orders whose currency or client has no lookup row
are dropped by the inner lookup joins. An id present in both order tables
gives one row per type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions import dates, json
from paylens.functions.failure_causes import SUCCESS_STATUS, failure_cause
from paylens.sources.tables import Tables

PAYIN = "payin"
PAYOUT = "payout"
PAYIN_SUCCESS_STATUS = SUCCESS_STATUS
PAYOUT_SUCCESS_STATUS = 4

UNIFIED_COLUMNS = (
    "order_id",
    "order_type",
    "payer_id",
    "client_id",
    "client_name",
    "currency",
    "status_id",
    "amount",
    "banking_details_issued",
    "is_success",
    "created_at",
)


def payin_rows(invoice: DataFrame, with_failure_cause: bool = False, with_engines: bool = False) -> DataFrame:
    """Pay-ins in the unified shape, before lookups (ids, not names)."""
    columns = [
        F.col("id").alias("order_id"),
        F.lit(PAYIN).alias("order_type"),
        F.col("payer_id").cast("string").alias("payer_id"),
        "client_id",
        "currency_id",
        "status_id",
        "amount",
        F.col("engine_id").isNotNull().alias("banking_details_issued"),
        (F.col("status_id") == PAYIN_SUCCESS_STATUS).alias("is_success"),
        "created_at",
    ]
    if with_failure_cause:
        columns.append(failure_cause().alias("failed_cause"))
    if with_engines:
        columns.append(F.array_compact(F.array("engine_id")).alias("engines"))
    return invoice.select(*columns)


def payout_rows(
    withdraw: DataFrame,
    payout_success_status: int = PAYOUT_SUCCESS_STATUS,
    with_failure_cause: bool = False,
    with_engines: bool = False,
    by_payer: bool = False,
) -> DataFrame:
    """Pay-outs in the unified shape, before lookups (ids, not names)."""
    payer = json.payer_from_extra("extra")
    columns = [
        F.col("id").alias("order_id"),
        F.lit(PAYOUT).alias("order_type"),
        # Filters cannot be moved into a generated row, which would parse the document again for each.
        (F.explode(F.array(payer)) if by_payer else payer).alias("payer_id"),
        "client_id",
        "currency_id",
        "status_id",
        "amount",
        F.col("engine_ids").isNotNull().alias("banking_details_issued"),
        (F.col("status_id") == payout_success_status).alias("is_success"),
        "created_at",
    ]
    if with_failure_cause:
        columns.append(F.lit(None).cast("string").alias("failed_cause"))
    if with_engines:
        columns.append(F.array_distinct(F.array_compact("engine_ids")).alias("engines"))
    return withdraw.select(*columns)


def raw_orders(
    tables: Tables,
    payout_success_status: int = PAYOUT_SUCCESS_STATUS,
    with_failure_cause: bool = False,
    with_engines: bool = False,
    by_payer: bool = False,
) -> DataFrame:
    """Both order types stacked, with ids but no lookup names and no rows dropped."""
    return payin_rows(tables.invoice, with_failure_cause, with_engines).unionByName(
        payout_rows(tables.withdraw, payout_success_status, with_failure_cause, with_engines, by_payer)
    )


def with_names(orders: DataFrame, tables: Tables) -> DataFrame:
    """Attach currency and client names; orders with an unknown one are dropped."""
    currency = tables.lookup("currency_list").select(
        F.col("id").alias("currency_id"), F.col("system_name").alias("currency")
    )
    client = tables.lookup("client").select(
        F.col("id").alias("client_id"), F.col("name").alias("client_name")
    )
    return orders.join(currency, "currency_id", "inner").join(client, "client_id", "inner")


def unified_orders(
    tables: Tables,
    payout_success_status: int = PAYOUT_SUCCESS_STATUS,
    with_failure_cause: bool = False,
    with_engines: bool = False,
    by_payer: bool = False,
) -> DataFrame:
    """Pay-ins and pay-outs in one shape with payer, client and currency names.

    ``payout_success_status`` is the pay-out status that counts as a success
    (pay-ins succeed with status 2). With ``with_failure_cause`` a
    ``failed_cause`` column carries the pay-in failure cause (NULL for
    pay-outs), with ``with_engines`` an ``engines`` column the distinct engines
    that issued banking details. Reports that filter or join on the payer set
    ``by_payer``: each pay-out's document is then parsed exactly once. Others
    leave it, and no document is parsed if they do not use the payer.
    """
    orders = with_names(raw_orders(tables, payout_success_status, with_failure_cause, with_engines, by_payer), tables)
    extra = ["failed_cause"] * with_failure_cause + ["engines"] * with_engines
    return orders.select(*UNIFIED_COLUMNS, *extra)


def orders_in_period(
    tables: Tables,
    start,
    end,
    payout_success_status: int = PAYOUT_SUCCESS_STATUS,
    by_payer: bool = False,
) -> DataFrame:
    """Unified orders created within whole days ``start`` to ``end``.

    A start after the end gives no rows.
    """
    return unified_orders(tables.within(start, end), payout_success_status, by_payer=by_payer)


def status_names(tables: Tables) -> DataFrame:
    """Status names of both order types: ``order_type, status_id, status``."""
    payin = tables.lookup("invoice_status_list").select(
        F.lit(PAYIN).alias("order_type"), F.col("id").alias("status_id"), F.col("system_name").alias("status")
    )
    payout = tables.lookup("withdraw_status_list").select(
        F.lit(PAYOUT).alias("order_type"), F.col("id").alias("status_id"), F.col("system_name").alias("status")
    )
    names = payin.unionByName(payout)
    small = tables.is_small("invoice_status_list") and tables.is_small("withdraw_status_list")
    return F.broadcast(names) if small else names
