"""Approximate reports against exact brute-force answers."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from data_folder import data_root
from paylens.operators.orders import orders_in_period, unified_orders
from paylens.plans import analytics
from paylens.sources.tables import Tables

START, END = "2025-01-01", "2025-12-31"


def test_approx_distinct_payers_within_tolerance(spark):
    tables = Tables.from_folder(spark, str(data_root() / "sf0.01"))
    approx = analytics.approx_distinct_payers_by_client_day(tables, START, END)
    orders = orders_in_period(tables, START, END).where(F.col("payer_id").isNotNull())
    exact = orders.groupBy("client_id", F.col("created_at").cast("date").alias("day")).agg(
        F.count_distinct("payer_id").alias("exact")
    )
    rows = approx.join(exact, ["client_id", "day"], "full_outer").collect()
    assert all(r.exact is not None and r.approx_payers is not None for r in rows)
    close = [abs(r.approx_payers - r.exact) <= max(0.05 * r.exact, 2 if r.exact < 40 else 0) for r in rows]
    assert sum(close) >= 0.99 * len(rows)
    assert all(abs(r.approx_payers - r.exact) <= 0.15 * r.exact for r in rows)


def test_approx_quantiles_have_ranks_near_exact(spark):
    tables = Tables.from_folder(spark, str(data_root() / "sf0.01"))
    approx = analytics.approx_amount_quantiles(tables, START, END)
    orders = orders_in_period(tables, START, END).where(F.col("is_success") & F.col("amount").isNotNull())
    keys = ["client_id", "currency", "order_type"]
    ranked = orders.select(
        *keys, "amount",
        F.row_number().over(Window.partitionBy(*keys).orderBy("amount")).alias("rank"),
    )
    values = {}
    for r in ranked.collect():
        values.setdefault((r.client_id, r.currency, r.order_type), []).append(r.amount)
    for row in approx.collect():
        amounts = values[(row.client_id, row.currency, row.order_type)]
        n = len(amounts)
        assert row.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            allowed = {amounts[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert got in allowed, (row, q)


def test_unified_orders_drop_unknown_lookups(spark):
    tables = Tables.from_folder(spark, str(data_root() / "odd"))
    unified = unified_orders(tables)
    assert unified.where(F.col("currency").isNull() | F.col("client_id").isNull()).count() == 0
    known = tables.invoice.join(
        tables.table("currency_list").select(F.col("id").alias("currency_id")), "currency_id", "left_semi"
    ).join(tables.table("client").select(F.col("id").alias("client_id")), "client_id", "left_semi")
    assert unified.where(F.col("order_type") == "payin").count() == known.count()
