"""Streaming versions of the cohort, volume, ticket and failure-cause tables.

Each function takes streaming DataFrames of the source tables (append-only,
split into micro-batches in any way) and returns the streaming result of an
aggregation without a watermark: rows are never dropped for lateness, and a
late row updates the group it belongs to. :func:`run_to_table` drives such a
query into a :class:`~paylens.streaming.changelog.ChangeLogTable` with a
checkpoint, so a stopped query resumes without losing or double-counting
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import schemas
from paylens.functions import dates
from paylens.functions.failure_causes import SUCCESS_STATUS, failure_cause
from paylens.functions.json import payer_from_extra
from paylens.functions.measures import count_where, sum_where, zero_if_null
from paylens.operators.orders import PAYIN, PAYOUT, PAYOUT_SUCCESS_STATUS
from paylens.operators.tickets import HANDLED_STATUS, REJECT, SUCCESS, parsed_tickets
from paylens.plans.payer_dashboard import active_payer_rows
from paylens.streaming.changelog import ChangeLogTable


def table_stream(
    spark: SparkSession, folder: str, name: str, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files matching ``pattern`` in ``folder`` as table ``name``.

    Files are taken in arrival order; ``files_per_batch`` bounds each
    micro-batch.
    """
    reader = spark.readStream.schema(schemas.SOURCE_SCHEMAS[name]).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def active_payer_stream(invoice: DataFrame, as_of) -> DataFrame:
    """New members of the active-payer cohort at ``as_of`` as pay-ins arrive (append mode)."""
    return active_payer_rows(invoice, as_of).dropDuplicates(["payer_id"])


def client_daily_orders(invoice: DataFrame, withdraw: DataFrame) -> DataFrame:
    """Daily orders, successes and amounts per client, currency id and order type."""
    payin = invoice.select(
        "client_id", "currency_id", F.lit(PAYIN).alias("order_type"), "created_at", "amount",
        (F.col("status_id") == SUCCESS_STATUS).alias("ok"),
    )
    payout = withdraw.select(
        "client_id", "currency_id", F.lit(PAYOUT).alias("order_type"), "created_at", "amount",
        (F.col("status_id") == PAYOUT_SUCCESS_STATUS).alias("ok"),
    )
    return payin.unionByName(payout).groupBy(
        "client_id", "currency_id", "order_type", dates.day_of("created_at").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        count_where(F.col("ok")).alias("success_orders"),
        zero_if_null(F.sum("amount"), schemas.MONEY_SUM).alias("amount"),
        zero_if_null(sum_where(F.col("ok"), F.col("amount")), schemas.MONEY_SUM).alias("success_amount"),
    )


def ticket_outcome_counts(ticket: DataFrame) -> DataFrame:
    """Handled, assigned tickets per client text and outcome, all time."""
    selected = ticket.where(
        (F.col("status_id") == HANDLED_STATUS) & F.col("assigned_to").isNotNull() & (F.col("assigned_to") != 0)
    )
    parsed = parsed_tickets(selected).where(F.col("client_ref").isNotNull() & (F.col("client_ref") != "0"))
    return parsed.groupBy(
        F.col("client_ref").alias("client_id"),
        F.when(F.col("has_decline_reason"), F.lit(REJECT)).otherwise(F.lit(SUCCESS)).alias("failed_flg"),
    ).agg(F.count(F.lit(1)).alias("tickets"))


def failure_cause_counts(invoice: DataFrame) -> DataFrame:
    """Daily pay-in counts per failure cause, ``not failed`` included."""
    labelled = invoice.select(dates.day_of("created_at").alias("day"), failure_cause().alias("failed_cause"))
    return labelled.where(F.col("failed_cause").isNotNull()).groupBy("day", "failed_cause").agg(
        F.count(F.lit(1)).alias("invoices")
    )


def payer_order_totals(invoice: DataFrame, withdraw: DataFrame) -> DataFrame:
    """Orders, successes and the last order time per payer across both order types."""
    payin = invoice.select(
        F.col("payer_id").cast("string").alias("payer_id"), "created_at", (F.col("status_id") == SUCCESS_STATUS).alias("ok")
    )
    payout = withdraw.select(
        payer_from_extra("extra").alias("payer_id"), "created_at", (F.col("status_id") == PAYOUT_SUCCESS_STATUS).alias("ok")
    )
    orders = payin.unionByName(payout).where(F.col("payer_id").isNotNull())
    return orders.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        count_where(F.col("ok")).alias("success_orders"),
        F.max("created_at").alias("last_order_at"),
    )


def run_to_table(result: DataFrame, table: ChangeLogTable, checkpoint: str, output_mode: str = "update") -> None:
    """Run a streaming result over everything available now, into ``table``.

    The checkpoint records consumed input and aggregation state; calling
    again with the same checkpoint continues where the last run stopped.
    """
    query = (
        result.writeStream.outputMode(output_mode)
        .foreachBatch(table.write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_table(table: ChangeLogTable, result: DataFrame) -> DataFrame:
    """The table's current rows, or no rows with the result's columns before the first batch."""
    current = table.read()
    if current is None:
        return result.sparkSession.createDataFrame([], result.schema)
    return current.select(*result.columns)
