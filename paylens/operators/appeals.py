"""Appeals: the latest appeal of each order and its decline reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.latest import latest_per_key
from paylens.operators.orders import unified_orders
from paylens.sources.tables import Tables

APPEAL_COLUMNS = ("order_id", "id", "decline_reason_id", "created_at", "updated_at")
ORDERS_WITH_APPEALS_COLUMNS = (
    "order_id",
    "order_type",
    "client_id",
    "client_name",
    "currency",
    "status_id",
    "amount",
    "banking_details_issued",
    "created_at",
    "has_appeal",
    "reason",
)


def latest_appeal_per_order(appeal: DataFrame) -> DataFrame:
    """The most recently changed appeal of each order.

    Appeals are ranked by ``updated_at``, or ``created_at`` where that is
    NULL, with a missing time ranking highest; the larger id breaks ties.
    All appeal columns of the chosen row are returned unchanged.
    """
    changed = F.coalesce(F.col("updated_at"), F.col("created_at"))
    return latest_per_key(
        appeal.select(*APPEAL_COLUMNS),
        keys=["order_id"],
        order=[changed, F.col("id")],
        payload=["id", "decline_reason_id", "created_at", "updated_at"],
    ).select(*APPEAL_COLUMNS)


def orders_with_appeals(
    tables: Tables,
    payout_success_status: int = 2,
    orders: DataFrame | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Unified orders with ``has_appeal`` and the ``reason`` of the latest appeal.

    ``reason`` is the decline-reason name verbatim, NULL without an appeal,
    without a reason id or for an id that has no name. An id used by both
    order types gets the same appeal on both rows. Pass ``orders`` to start
    from already-filtered unified orders; when they are the orders created
    within ``start`` to ``end``, passing the period too lets only the
    appeals of those orders' ids be ranked (all appeals of an order are
    kept, so the latest one does not change).
    """
    if orders is None:
        orders = unified_orders(tables, payout_success_status)
    appeal = tables.appeal
    if start is not None and end is not None:
        created = tables.within(start, end)
        ids = created.invoice.select(F.col("id").alias("order_id")).unionByName(
            created.withdraw.select(F.col("id").alias("order_id"))
        )
        appeal = appeal.join(ids, "order_id", "left_semi")
    latest = latest_appeal_per_order(appeal).select(
        "order_id", F.lit(True).alias("_appealed"), "decline_reason_id"
    )
    reasons = tables.lookup("appeal_decline_reason_list").select(
        F.col("id").alias("decline_reason_id"), F.col("display_name").alias("reason")
    )
    joined = orders.join(latest, "order_id", "left").join(reasons, "decline_reason_id", "left")
    return joined.select(
        *[c for c in orders.columns],
        F.coalesce(F.col("_appealed"), F.lit(False)).alias("has_appeal"),
        "reason",
    )
