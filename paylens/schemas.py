"""Declared schemas of the source tables.

Timestamps are zone-less (``TIMESTAMP_NTZ``): the sources store wall-clock
times with no zone, and keeping them zone-less makes every date boundary
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

INVOICE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("payer_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("currency_id", T.IntegerType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("amount", T.DecimalType(18, 5)),
    T.StructField("engine_id", T.LongType()),
    T.StructField("error_code", T.IntegerType()),
    T.StructField("fail_cause", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

WITHDRAW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("extra", T.StringType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("currency_id", T.IntegerType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("amount", T.DecimalType(18, 5)),
    T.StructField("engine_ids", T.ArrayType(T.LongType())),
    T.StructField("created_at", T.TimestampNTZType()),
])

TICKET = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ticket_info", T.StringType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("assigned_to", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

APPEAL = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("decline_reason_id", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

CLIENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

CURRENCY_LIST = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("system_name", T.StringType()),
])

INVOICE_STATUS_LIST = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("system_name", T.StringType()),
])

WITHDRAW_STATUS_LIST = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("system_name", T.StringType()),
])

APPEAL_DECLINE_REASON_LIST = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("display_name", T.StringType()),
])

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "invoice": INVOICE,
    "withdraw": WITHDRAW,
    "ticket": TICKET,
    "appeal": APPEAL,
    "client": CLIENT,
    "currency_list": CURRENCY_LIST,
    "invoice_status_list": INVOICE_STATUS_LIST,
    "withdraw_status_list": WITHDRAW_STATUS_LIST,
    "appeal_decline_reason_list": APPEAL_DECLINE_REASON_LIST,
}

# Lookup tables: fixed, small lists that are joined to the fact tables.
LOOKUP_TABLES = (
    "client",
    "currency_list",
    "invoice_status_list",
    "withdraw_status_list",
    "appeal_decline_reason_list",
)

COUNT = T.LongType()
MONEY = T.DecimalType(18, 5)
MONEY_SUM = T.DecimalType(28, 5)
MONEY_TOTAL = T.DecimalType(38, 5)

# Output schema of the daily merchant report, shared by its exports.
CLIENT_DAILY_REPORT = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("client_name", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("orders_count", COUNT),
        T.StructField("count_get_engine", COUNT),
        T.StructField("orders_count_success", COUNT),
        T.StructField("amount_success", MONEY_SUM),
        T.StructField("amount", MONEY_SUM),
        T.StructField("count_appeal", COUNT),
        T.StructField("count_reject_appeals", COUNT),
    ]
    + [
        T.StructField(name, COUNT)
        for name in (
            "reason_not_a_receipt",
            "reason_fake_receipt",
            "reason_wrong_datetime",
            "reason_details_mismatch",
            "reason_other_recipient",
            "reason_statement_requested",
            "reason_auto_declined",
            "reason_duplicate_receipt",
        )
    ]
    + [
        T.StructField("order_type", T.StringType()),
        T.StructField("processing_date", T.DateType()),
    ]
)
