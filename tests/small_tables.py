"""Small source tables, made up for the tests."""

import datetime as dt
from decimal import Decimal

from paylens import schemas
from paylens.sources.tables import Tables

DAY = dt.datetime(2025, 6, 10, 12)


def payin(id, payer=7, client=1, status=2, amount="10.00000", engine=5, at=DAY):
    return (id, payer, client, 1, status, Decimal(amount), engine, None, None, at)


def payout(id, engines, status=2, amount="4.00000", at=DAY):
    return (id, '{"payerInfo":{"userID":"7"}}', 1, 1, status, Decimal(amount), engines, at)


def make_tables(spark, invoices=(), withdrawals=(), appeals=(), tickets=()):
    frame = spark.createDataFrame
    return Tables.from_frames(
        {
            "invoice": frame(list(invoices), schemas.INVOICE),
            "withdraw": frame(list(withdrawals), schemas.WITHDRAW),
            "ticket": frame(list(tickets), schemas.TICKET),
            "appeal": frame(list(appeals), schemas.APPEAL),
            "client": frame([(1, "Shop")], "id bigint, name string"),
            "currency_list": frame([(1, "EUR")], "id int, system_name string"),
            "appeal_decline_reason_list": frame([(2, "Поддельный чек")], "id int, display_name string"),
        }
    )
