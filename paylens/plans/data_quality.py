"""Data-quality reports: exported copies, unusable ticket references,
orphan references, ids shared by both order types and merchant names that
collide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions import json
from paylens.operators.tickets import parsed_tickets
from paylens.sources.tables import Tables

TICKET_COLUMNS = ("id", "ticket_info", "status_id", "assigned_to", "created_at")


def duplicate_ticket_rows(ticket: DataFrame) -> DataFrame:
    """Ticket rows exported more than once: their five columns and ``copies``.

    Rows are copies when all five columns are equal, NULL equal to NULL.
    """
    counted = ticket.groupBy(*TICKET_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


def invalid_ticket_info_rows(ticket: DataFrame) -> DataFrame:
    """Tickets whose JSON names no usable order, with the first problem that applies.

    ``not_json`` (NULL or not valid JSON), ``missing`` (no ``orderID``),
    ``null`` (``orderID`` is JSON null), ``zero`` (reads as 0) or
    ``not_integer`` (anything else that is no 64-bit integer).
    """
    parsed = parsed_tickets(ticket.select("id", "ticket_info"), with_validity=True)
    named = F.array_contains(F.json_object_keys("ticket_info"), F.lit("orderID"))
    checks = {
        "not_json": ~F.col("info_valid"),
        "null": F.col("order_ref").isNull() & F.coalesce(named, F.lit(False)),
        "missing": F.col("order_ref").isNull(),
        "zero": json.integer_text(F.col("order_ref")) == 0,
        "not_integer": F.col("order_id").isNull(),
    }
    number = F.lit(None).cast("int")
    for position, check in reversed(list(enumerate(checks.values()))):
        number = F.when(check, F.lit(position)).otherwise(number)
    # As an aggregate, the number is computed once per row and filtered afterwards.
    found = parsed.groupBy("id", "ticket_info").agg(F.max(number).alias("_problem")).where(F.col("_problem").isNotNull())
    return found.select("id", "ticket_info", F.element_at(F.array(*map(F.lit, checks)), F.col("_problem") + 1).alias("problem"))


def _order_ids(tables: Tables) -> DataFrame:
    return tables.invoice.select(F.col("id").alias("order_id")).unionByName(
        tables.withdraw.select(F.col("id").alias("order_id"))
    )


def orphan_order_references(tables: Tables) -> DataFrame:
    """Appeals and tickets referring to an order id present in neither order table."""
    appeals = tables.appeal.select(
        F.lit("appeal").alias("source"), F.col("id").alias("record_id"), "order_id"
    )
    tickets = (
        parsed_tickets(tables.ticket.select("id", "ticket_info"))
        .where(F.col("order_id").isNotNull())
        .select(F.lit("ticket").alias("source"), F.col("id").alias("record_id"), "order_id")
    )
    references = appeals.unionByName(tickets).distinct()
    return references.join(_order_ids(tables), "order_id", "left_anti").select("source", "record_id", "order_id")


def order_id_collisions(tables: Tables) -> DataFrame:
    """Ids used by both a pay-in and a pay-out, with the tickets and appeals each reaches."""
    shared = tables.invoice.select("id", F.col("created_at").alias("invoice_created_at")).join(
        tables.withdraw.select("id", F.col("created_at").alias("withdraw_created_at")), "id", "inner"
    ).withColumnRenamed("id", "order_id")
    # References are counted for all ids, so that the two order tables are joined only once.
    tickets = parsed_tickets(tables.ticket.select("ticket_info")).select("order_id", F.lit(True).alias("_ticket"))
    references = tickets.unionByName(tables.appeal.select("order_id", F.lit(False).alias("_ticket")))
    counts = (
        references.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count_if("_ticket").alias("ticket_rows"), F.count_if(~F.col("_ticket")).alias("appeals"))
    )
    return shared.join(counts, "order_id", "left").select(
        "order_id",
        "invoice_created_at",
        "withdraw_created_at",
        F.coalesce("ticket_rows", F.lit(0)).alias("ticket_rows"),
        F.coalesce("appeals", F.lit(0)).alias("appeals"),
    )


def _simple_lower(text: Column) -> Column:
    """Lower case letter by letter: neither a letter's neighbours nor its length in lower case matter."""
    return F.array_join(F.transform(F.split(text, ""), lambda letter: F.substring(F.lower(letter), 1, 1)), "")


def client_name_collisions(client: DataFrame) -> DataFrame:
    """Merchant names held by several client ids, equal up to case and surrounding white space."""
    named = client.where(F.col("name").isNotNull()).select(
        "id", "name", _simple_lower(F.regexp_replace("name", r"(?U)^\s+|\s+$", "")).alias("name_key")
    )
    per_name = named.groupBy("name_key", "name").agg(
        F.count_distinct("id").alias("_ids"), F.collect_set("id").alias("_id_set")
    )
    per_key = per_name.groupBy("name_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_id_set")))).alias("client_ids"),
        F.array_sort(F.collect_set("name")).alias("names"),
        F.max(F.col("_ids") >= 2).alias("exact_collision"),
    )
    return per_key.where(F.size("client_ids") >= 2)
