"""Physical plans: filters reach the scan, lookups are broadcast, no Python
row-at-a-time work and no Cartesian products anywhere."""

import re

import pytest

from data_folder import data_root
from paylens.plans import runs

PLANNED = [
    "active_payers",
    "payer_metrics",
    "payer_metrics_period_scope",
    "client_daily_report",
    "client_period_summary",
    "rejected_ticket_causes",
    "payer_order_history",
    "order_history_all",
    "client_weekly_volume",
    "daily_active_cohort_size",
    "weekly_active_payers",
    "payer_concentration",
    "client_volume_anomalies",
    "ticket_response_latency",
    "operator_ticket_load",
    "order_id_collisions",
    "invalid_ticket_info_rows",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", PLANNED)
def test_no_python_udf_and_no_cartesian_product(spark, report):
    plan = _plan(getattr(runs, report)(spark, str(data_root() / "sf0.01")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, (report, forbidden)


def test_period_filter_and_columns_reach_the_scan(spark):
    df = runs.client_daily_report(spark, str(data_root() / "sf0.01"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at,2025-06-01" in plan
    assert "ReadSchema: struct<id:bigint,client_id:bigint,currency_id:int,status_id:int,amount:decimal(18,5)" in plan
    assert "fail_cause" not in plan.split("Scan parquet")[1].split("ReadSchema")[1].split("\n")[0]


def test_lookups_are_broadcast(spark):
    plan = _plan(runs.unified_orders(spark, str(data_root() / "sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_orders_are_combined_before_the_cohort_is_matched(spark):
    from paylens.plans.payer_dashboard import cohort_from_ids, payer_order_stats
    from paylens.sources.tables import Tables

    tables = Tables.from_folder(spark, str(data_root() / "sf0.01"))
    cohort = cohort_from_ids(spark, ["4242424", "10000001"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = _plan(payer_order_stats(tables, cohort, "2025-01-01", "2025-08-31", ordered=False)).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    semi = next(k for k, line in enumerate(lines) if "LeftSemi" in line)
    below = lines[semi + 1 : next(k for k, line in enumerate(lines) if k > semi and "Scan" in line)]
    assert any("HashAggregate" in line and "partial_count" in line for line in below)
    # Below the first aggregation nothing is shuffled: one payer's orders never meet in one task.
    first = max(k for k, line in enumerate(below) if "HashAggregate" in line)
    assert not any("Exchange hashpartitioning" in line for line in below[first:])


def _plan_of_large_tables(spark, report) -> str:
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return _plan(report(spark, str(data_root() / "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_colliding_ids_are_found_by_one_join_of_the_order_tables(spark):
    assert _plan_of_large_tables(spark, runs.order_id_collisions).count("SortMergeJoin") == 2


def test_daily_cohort_size_reads_the_payins_once(spark):
    assert _plan_of_large_tables(spark, runs.daily_active_cohort_size).count("Scan parquet") == 1


def test_payer_metrics_are_not_shuffled_again_after_the_cohort_is_matched(spark):
    assert "Exchange" not in _plan_of_large_tables(spark, runs.payer_metrics).split("LeftSemi")[0]


@pytest.mark.parametrize(
    ("report", "documents"),
    [
        ("ticket_outcomes", 1),
        ("failed_invoice_causes", 1),
        ("rejected_ticket_causes", 1),
        ("operator_ticket_load", 1),
        ("payer_order_history", 1),
        ("payer_concentration", 1),
        ("payer_metrics", 3),  # tickets, pay-outs by ticket, pay-outs by payer
        ("order_event_log", 2),  # two reads of the tickets
        ("client_daily_report", 0),
    ],
)
def test_each_scanned_document_is_parsed_once(spark, report, documents):
    plan = getattr(runs, report)(spark, str(data_root() / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == documents


def test_reports_read_only_their_days_of_a_partitioned_table(spark, scratch_dir):
    from paylens.plans import jobs, merchant_reports, payer_dashboard
    from paylens.sources.snapshots import DayPartitionedTable
    from paylens.sources.tables import Tables

    plain = Tables.from_folder(spark, str(data_root() / "sf0.001"))
    jobs.invoice_daily_extract(spark, plain.invoice, "2025-08-01", "2025-08-31", scratch_dir)
    stored = DayPartitionedTable(spark, scratch_dir, "day").read()
    by_day = plain.replace(invoice=stored)

    report = merchant_reports.client_daily_report(by_day, "2025-08-10", "2025-08-12")
    assert report.count() > 0
    days = "PartitionFilters: [isnotnull(day#0), (day#0 >= 2025-08-10), (day#0 <= 2025-08-12)]"
    scans = [line for line in re.sub(r"day#\d+", "day#0", _plan(report)).splitlines() if "Scan parquet" in line]
    from_table = [line for line in scans if scratch_dir in line]
    assert from_table and all(days in line for line in from_table)
    same = merchant_reports.client_daily_report(plain, "2025-08-10", "2025-08-12")
    assert sorted(map(repr, report.collect())) == sorted(map(repr, same.collect()))

    recent = payer_dashboard.active_payers(payer_dashboard.recent_invoices(by_day, "2025-08-31"), "2025-08-31")
    assert "2025-08-01)]" in _plan(recent).split("PartitionFilters: ")[1]
    assert sorted(map(repr, recent.collect())) == sorted(
        map(repr, payer_dashboard.active_payers(plain.invoice, "2025-08-31").collect())
    )
