"""Support tickets: parsed references, latest ticket per order, outcomes.

A ticket refers to an order through ``ticket_info.orderID``. The id is read
as text (a JSON number as its digits) and then as a 64-bit integer with
surrounding blanks ignored; invalid JSON, a missing key, JSON ``null``, a
non-integer and 0 leave the ticket without an order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions import dates, json

HANDLED_STATUS = 4
REJECT = "reject"
SUCCESS = "success"

# Tickets without a time rank above every timed ticket: their packed key
# starts here, above twice the microseconds of any representable timestamp.
_UNTIMED = 1 << 62


def parsed_tickets(ticket: DataFrame, with_validity: bool = False) -> DataFrame:
    """Tickets with the references of their JSON document parsed.

    Adds ``order_id`` (BIGINT, NULL when the ticket names no usable order),
    ``order_ref`` and ``client_ref`` (the ``orderID`` and ``clientID`` texts),
    ``has_decline_reason`` and, with ``with_validity``, ``info_valid`` (the text
    is one whole JSON value). The fields come out of a generated row, which
    filters cannot be moved into, so the document is parsed once per row however
    many fields a report filters on.
    """

    def references(info: Column) -> Column:
        valid = (info.isNotNull() | json.is_json("ticket_info")).alias("info_valid")
        return F.struct(
            json.ticket_order_id(info).alias("order_id"),
            json.exact_number("ticket_info", "orderID", info["orderID"]).alias("order_ref"),
            json.exact_number("ticket_info", "clientID", info["clientID"]).alias("client_ref"),
            info["appealDeclineReasonID"].isNotNull().alias("has_decline_reason"),
            *([valid] if with_validity else []),
        )

    info = json.parse("ticket_info", json.TICKET_FIELDS)
    return ticket.select(*ticket.columns, F.inline_outer(F.transform(F.array(info), references)))


def per_order(parsed: DataFrame, *aggregates) -> DataFrame:
    """Aggregate parsed tickets per usable order id; tickets without one are dropped.

    The order id is parsed from JSON, an expensive expression. Grouping by
    it and returning it as an aggregate (not as the grouping key) keeps
    filters on ``order_id`` (including those Spark infers from joins) above
    the aggregate, so every document is parsed once.
    """
    grouped = parsed.groupBy(F.col("order_id").alias("_order")).agg(F.max("order_id").alias("order_id"), *aggregates)
    return grouped.where(F.col("order_id").isNotNull()).drop("_order")


def ticket_order_ids(ticket: DataFrame) -> DataFrame:
    """Distinct usable order ids named by any ticket, as ``order_id``."""
    return per_order(parsed_tickets(ticket.select("ticket_info")))


def latest_ticket_keys(ticket: DataFrame) -> DataFrame:
    """Per usable order id, ``latest_key``: its latest ticket packed into one BIGINT.

    The key orders tickets by ``created_at`` (a NULL time above every time)
    and then by the decline flag, so ``max`` picks the latest ticket and,
    on equal times, a declined one. As a plain ``max`` it runs as a hash
    aggregate that combines map-side, and it can be maintained by a
    streaming aggregation.
    """
    micros = dates.epoch_micros("created_at")
    declined = F.col("has_decline_reason").cast("long")
    packed = F.when(F.col("created_at").isNull(), F.lit(_UNTIMED) + declined).otherwise(micros * 2 + declined)
    return per_order(parsed_tickets(ticket.select("ticket_info", "created_at")), F.max(packed).alias("latest_key"))


def decode_latest_ticket(keys: DataFrame) -> DataFrame:
    """``order_id, has_decline_reason, created_at`` from :func:`latest_ticket_keys` rows."""
    key = F.col("latest_key")
    return keys.select(
        "order_id",
        (key.bitwiseAND(F.lit(1)) == 1).alias("has_decline_reason"),
        F.when(key < _UNTIMED, dates.from_epoch_micros(F.shiftright(key, 1))).alias(
            "created_at"
        ),
    )


def latest_ticket_per_order(ticket: DataFrame, start=None, end=None) -> DataFrame:
    """Newest ticket of each order over all history, kept if it falls in the period.

    For each usable order id the ticket with the latest ``created_at`` is
    chosen before any date filter; a NULL time counts as latest and on equal
    times a declined ticket wins. With ``start`` and ``end`` the order is kept
    only when the chosen ticket was created within those whole days (a NULL
    time never is). Returns ``order_id, has_decline_reason, created_at``.
    """
    latest = decode_latest_ticket(latest_ticket_keys(ticket))
    if start is None and end is None:
        return latest
    s, e = dates.check_period(start, end, allow_reversed=True)
    return latest.where(dates.in_period("created_at", s, e))


def ticket_outcomes(ticket: DataFrame, start, end) -> DataFrame:
    """Handled, assigned tickets of a period with their client, order and outcome.

    One row per ticket row (exported copies each give a row) with status 4,
    an assignee other than NULL or 0, created within the period and a
    ``clientID`` other than NULL or ``'0'``. ``client_id`` and ``order_id``
    are the texts of ``clientID`` and ``orderID``; ``failed_flg`` is
    ``reject`` when the ticket carries a decline reason, else ``success``.
    """
    return ticket_outcome_rows(ticket, start, end).drop("created_at")


def ticket_outcome_rows(ticket: DataFrame, start, end) -> DataFrame:
    """:func:`ticket_outcomes` plus the ticket's ``created_at``."""
    selected = ticket.where(
        (F.col("status_id") == HANDLED_STATUS)
        & F.col("assigned_to").isNotNull()
        & (F.col("assigned_to") != 0)
        & dates.in_period("created_at", start, end)
    )
    parsed = parsed_tickets(selected)
    return parsed.where(F.col("client_ref").isNotNull() & (F.col("client_ref") != "0")).select(
        F.col("client_ref").alias("client_id"),
        F.when(F.col("has_decline_reason"), F.lit(REJECT)).otherwise(F.lit(SUCCESS)).alias("failed_flg"),
        F.col("order_ref").alias("order_id"),
        "created_at",
    )
