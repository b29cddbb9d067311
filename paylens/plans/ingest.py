"""Ingest jobs: raw order, ticket and appeal files into typed tables.

Each job reads its source with the declared schema (a missing column or an
unreadable type fails the job before anything is written), sets aside rows
that cannot be keyed or placed in time in a quarantine table with a reason,
and replaces the typed table's contents with the accepted rows. Both tables
are snapshot tables, so a failed run leaves the previous contents in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import schemas
from paylens.functions import json
from paylens.operators.tickets import parsed_tickets
from paylens.sources.snapshots import SnapshotTable
from paylens.sources.tables import BROADCAST_MAX_ROWS, conform
from paylens.sources.workspace import checkpoint_dir


def raw_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four raw tables of ``folder`` (``<table>.parquet``) as exported."""
    return {name: spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet") for name in LOADS}


def _reasons(df: DataFrame, required: list[str], unique_key: str | None) -> DataFrame:
    """``df`` with ``reason``: the first rule a row breaks, or NULL when accepted.

    Repeated ids are found first, from the id column alone, and kept as a
    checkpoint. They are few in a sound export and are then broadcast, so whole
    rows are not shuffled; beyond the row limit the join shuffles.
    """
    flagged = df
    if unique_key is not None:
        repeated = (
            df.where(F.col(unique_key).isNotNull())
            .groupBy(unique_key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .select(unique_key, F.lit(True).alias("_repeated"))
        )
        checkpoint_dir(df.sparkSession)
        repeated = repeated.checkpoint()
        small = repeated.count() <= BROADCAST_MAX_ROWS
        flagged = df.join(F.broadcast(repeated) if small else repeated, unique_key, "left")
    reason = None
    for column in required:
        clause = F.col(column).isNull()
        reason = F.when(clause, F.lit(f"null_{column}")) if reason is None else reason.when(clause, F.lit(f"null_{column}"))
    if unique_key is not None:
        reason = reason.when(F.col("_repeated"), F.lit(f"duplicate_{unique_key}"))
    return flagged.withColumn("reason", reason).select(*df.columns, "reason")


def _split_and_write(flagged: DataFrame, columns: list[str], target: SnapshotTable, quarantine: SnapshotTable) -> DataFrame:
    """Write rejected rows (with their reason), then accepted rows, each in a pass over the source."""
    quarantine.replace(flagged.where(F.col("reason").isNotNull()))
    target.replace(flagged.where(F.col("reason").isNull()).select(*columns))
    return target.read()


def invoice_ingest(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """Typed pay-in table under ``<folder>/invoice``, rejects under ``<folder>/invoice_quarantine``.

    Rows without id or creation time, and every row of an id that occurs
    more than once, are quarantined. Returns the accepted rows.
    """
    typed = conform(raw, schemas.INVOICE, "invoice")
    flagged = _reasons(typed, ["id", "created_at"], "id")
    return _split_and_write(
        flagged,
        typed.columns,
        SnapshotTable(spark, f"{folder}/invoice"),
        SnapshotTable(spark, f"{folder}/invoice_quarantine"),
    )


def withdraw_ingest(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """Typed pay-out table with ``payer_id`` and ``extra_valid`` added.

    ``payer_id`` is the text at ``extra.payerInfo.userID``; ``extra_valid``
    tells whether ``extra`` is a well-formed JSON object. Rows with invalid
    ``extra`` are kept; rows without id or time and repeated ids are
    quarantined.
    """
    typed = conform(raw, schemas.WITHDRAW, "withdraw")
    parsed = typed.withColumn("_extra", json.parse("extra", json.PAYOUT_FIELDS))
    enriched = parsed.select(
        *typed.columns,
        json.payout_payer(F.col("_extra"), "extra").alias("payer_id"),
        F.col("_extra").isNotNull().alias("extra_valid"),
    )
    flagged = _reasons(enriched, ["id", "created_at"], "id")
    return _split_and_write(
        flagged,
        enriched.columns,
        SnapshotTable(spark, f"{folder}/withdraw"),
        SnapshotTable(spark, f"{folder}/withdraw_quarantine"),
    )


def ticket_ingest(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """Typed ticket table with the order id, client reference and decline flag parsed.

    Every row is kept, exported copies included. Rows without id or with a
    NULL or unreadable ``ticket_info`` are also copied to quarantine.
    """
    typed = conform(raw, schemas.TICKET, "ticket")
    parsed = parsed_tickets(typed, with_validity=True)
    enriched = parsed.select(*typed.columns, "order_id", "client_ref", "has_decline_reason", "info_valid")
    reason = F.when(F.col("id").isNull(), F.lit("null_id")).when(~F.col("info_valid"), F.lit("unreadable_ticket_info"))
    checked = enriched.withColumn("reason", reason)
    columns = [*typed.columns, "order_id", "client_ref", "has_decline_reason"]
    target = SnapshotTable(spark, f"{folder}/ticket")
    SnapshotTable(spark, f"{folder}/ticket_quarantine").replace(
        checked.where(F.col("reason").isNotNull()).select(*typed.columns, "reason")
    )
    target.replace(checked.select(*columns))
    return target.read()


def appeal_ingest(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """Typed appeal table; rows without id, order id or time and repeated ids are quarantined.

    Appeals of unknown orders and reason ids without a name are accepted.
    """
    typed = conform(raw, schemas.APPEAL, "appeal")
    flagged = _reasons(typed, ["id", "order_id", "created_at"], "id")
    return _split_and_write(
        flagged,
        typed.columns,
        SnapshotTable(spark, f"{folder}/appeal"),
        SnapshotTable(spark, f"{folder}/appeal_quarantine"),
    )


LOADS = {"invoice": invoice_ingest, "withdraw": withdraw_ingest, "ticket": ticket_ingest, "appeal": appeal_ingest}
