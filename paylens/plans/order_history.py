"""Order histories: every order with its status name and failure cause.

The history of one payer at one named client is the full history filtered
on both, newest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.orders import status_names, unified_orders
from paylens.sources.tables import Tables

HISTORY_COLUMNS = (
    "payer_id",
    "order_id",
    "client_name",
    "currency",
    "status",
    "amount",
    "banking_details_issued",
    "created_at",
    "order_type",
    "failed_cause",
)


def order_history_all(tables: Tables) -> DataFrame:
    """All orders of every payer with status name and failure cause.

    Orders need a row in their type's status list (matched on
    ``status_id``); ``failed_cause`` is the pay-in failure cause and NULL for
    pay-outs.
    """
    orders = unified_orders(tables, with_failure_cause=True, by_payer=True)
    named = orders.join(status_names(tables), ["order_type", "status_id"], "inner")
    return named.select(*HISTORY_COLUMNS)


def payer_order_history(tables: Tables, payer_id: str, client_name: str) -> DataFrame:
    """Every order of one payer at one named client, newest first.

    Both values match exactly as stored (case, blanks and Unicode). Ties on
    time are ordered by order type, then order id; a NULL time comes first.
    When the payer id is a plain decimal number, the pay-in side is also
    filtered on its numeric payer column, which Spark pushes to the scan.
    """
    payer = str(payer_id)
    if payer.isdigit() and (payer == "0" or not payer.startswith("0")) and int(payer) < 2**63:
        tables = tables.replace(invoice=tables.invoice.where(F.col("payer_id") == F.lit(int(payer))))
    history = order_history_all(tables).where(
        (F.col("payer_id") == F.lit(payer)) & (F.col("client_name") == F.lit(client_name))
    )
    return history.orderBy(F.desc_nulls_first("created_at"), F.asc("order_type"), F.asc("order_id"))
