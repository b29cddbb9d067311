"""Ready-to-run reports over a folder of Parquet source tables.

Each function takes a session and the folder holding ``<table>.parquet``
for every source table, and returns the report as a DataFrame, using the
standard reporting calendar of :mod:`paylens.plans.calendar`. Jobs that
write keep their tables under the session's shared checkpoint folder
(:mod:`paylens.sources.workspace`).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import appeals, orders, tickets
from paylens.plans import (
    analytics,
    data_quality,
    episodes,
    ingest,
    jobs,
    merchant_reports,
    order_history,
    payer_dashboard,
    timelines,
)
from paylens.plans.calendar import (
    AS_OF,
    HISTORY_CLIENT,
    HISTORY_PAYER,
    RESEARCH_END,
    RESEARCH_START,
    YEAR_END,
    YEAR_START,
)
from paylens.sources.snapshots import SnapshotTable
from paylens.sources.tables import Tables
from paylens.sources.workspace import job_folder
from paylens.streaming import queries as streaming
from paylens.streaming.changelog import ChangeLogTable


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables.from_folder(spark, folder)


def _ytd() -> tuple[dt.date, dt.date]:
    return payer_dashboard.year_to_date(AS_OF)


# Orders, tickets and appeals


def unified_orders(spark: SparkSession, folder: str) -> DataFrame:
    return orders.unified_orders(_tables(spark, folder))


def orders_in_period(spark: SparkSession, folder: str) -> DataFrame:
    return orders.orders_in_period(_tables(spark, folder), *_ytd())


def latest_ticket_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return tickets.latest_ticket_per_order(_tables(spark, folder).ticket, *_ytd())


def order_owners(spark: SparkSession, folder: str) -> DataFrame:
    return payer_dashboard.order_owners(_tables(spark, folder))


def ticket_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return tickets.ticket_outcomes(_tables(spark, folder).ticket, RESEARCH_START, RESEARCH_END)


def latest_appeal_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return appeals.latest_appeal_per_order(_tables(spark, folder).appeal)


def orders_with_appeals(spark: SparkSession, folder: str) -> DataFrame:
    rows = appeals.orders_with_appeals(_tables(spark, folder))
    return rows.select(*appeals.ORDERS_WITH_APPEALS_COLUMNS)


# Payer dashboard


def active_payers(spark: SparkSession, folder: str) -> DataFrame:
    return payer_dashboard.active_payers(payer_dashboard.recent_invoices(_tables(spark, folder), AS_OF), AS_OF)


def payer_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return payer_dashboard.payer_order_stats(t, payer_dashboard.active_payers(payer_dashboard.recent_invoices(t, AS_OF), AS_OF), *_ytd())


def payer_ticket_stats(spark: SparkSession, folder: str) -> DataFrame:
    return payer_dashboard.payer_ticket_stats(_tables(spark, folder), *_ytd())


def payer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return payer_dashboard.payer_metrics(t, payer_dashboard.active_payers(payer_dashboard.recent_invoices(t, AS_OF), AS_OF), *_ytd())


def payer_metrics_period_scope(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    cohort = payer_dashboard.active_payers(payer_dashboard.recent_invoices(t, AS_OF), AS_OF)
    return payer_dashboard.payer_metrics(t, cohort, *_ytd(), ticket_scope="period")


def active_payer_changes(spark: SparkSession, folder: str) -> DataFrame:
    previous, as_of = payer_dashboard.trailing_period(AS_OF)
    return timelines.active_payer_changes(_tables(spark, folder).invoice, previous, as_of)


def payer_metrics_trailing_period(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    cohort = payer_dashboard.active_payers(payer_dashboard.recent_invoices(t, AS_OF), AS_OF)
    return payer_dashboard.payer_metrics(t, cohort, *payer_dashboard.trailing_period(AS_OF))


def active_payers_refresh(spark: SparkSession, folder: str) -> DataFrame:
    snapshot = SnapshotTable(spark, job_folder(spark, "payer_dashboard", folder) + "/top_payers")
    return jobs.active_payers_refresh(_tables(spark, folder), AS_OF, snapshot)


def payer_metrics_refresh(spark: SparkSession, folder: str) -> DataFrame:
    base = job_folder(spark, "payer_dashboard", folder)
    cohort = SnapshotTable(spark, base + "/top_payers")
    t = _tables(spark, folder)
    if cohort.label() != AS_OF.isoformat():
        jobs.active_payers_refresh(t, AS_OF, cohort)
    return jobs.payer_metrics_refresh(t, AS_OF, cohort, SnapshotTable(spark, base + "/info_about_payers"))


def payer_dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.payer_dashboard_refresh(spark, _tables(spark, folder), AS_OF, job_folder(spark, "payer_dashboard", folder))


def payer_metrics_incremental_upsert(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    target = SnapshotTable(spark, job_folder(spark, "payer_metrics_upsert", folder) + "/info_about_payers")
    return jobs.payer_metrics_upsert(t, AS_OF, payer_dashboard.active_payers(payer_dashboard.recent_invoices(t, AS_OF), AS_OF), target)


# Merchant reports


def client_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    return merchant_reports.client_daily_report(_tables(spark, folder), RESEARCH_START, RESEARCH_END)


def client_daily_report_by_engine(spark: SparkSession, folder: str) -> DataFrame:
    return merchant_reports.client_daily_report_by_engine(_tables(spark, folder), RESEARCH_START, RESEARCH_END)


def client_daily_report_payout_status4(spark: SparkSession, folder: str) -> DataFrame:
    return merchant_reports.client_daily_report(
        _tables(spark, folder), RESEARCH_START, RESEARCH_END, payout_success_status=orders.PAYOUT_SUCCESS_STATUS
    )


def client_period_summary(spark: SparkSession, folder: str) -> DataFrame:
    daily = merchant_reports.client_daily_report(_tables(spark, folder), RESEARCH_START, RESEARCH_END)
    return merchant_reports.client_period_summary(daily)


def client_daily_report_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    path = job_folder(spark, "client_daily_report_csv", folder) + f"/export-{uuid.uuid4().hex}"
    return jobs.client_daily_report_csv_export(_tables(spark, folder), RESEARCH_START, RESEARCH_END, path)


def client_daily_report_restartable(spark: SparkSession, folder: str) -> DataFrame:
    path = job_folder(spark, "client_daily_report_by_day", folder)
    return jobs.client_daily_report_restartable(spark, _tables(spark, folder), RESEARCH_START, RESEARCH_END, path)


def merchant_research_run(spark: SparkSession, folder: str) -> DataFrame:
    out = job_folder(spark, "merchant_research", folder)
    return jobs.merchant_research_run(spark, _tables(spark, folder), RESEARCH_START, RESEARCH_END, out)


def rejected_ticket_causes(spark: SparkSession, folder: str) -> DataFrame:
    return merchant_reports.rejected_ticket_causes(_tables(spark, folder), RESEARCH_START, RESEARCH_END)


def failed_invoice_causes(spark: SparkSession, folder: str) -> DataFrame:
    return merchant_reports.failed_invoice_causes(_tables(spark, folder), RESEARCH_START, RESEARCH_END)


def invoice_failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    return merchant_reports.invoice_failure_causes(_tables(spark, folder).invoice)


def invoice_daily_extract(spark: SparkSession, folder: str) -> DataFrame:
    path = job_folder(spark, "invoice_by_day", folder)
    return jobs.invoice_daily_extract(spark, _tables(spark, folder).invoice, YEAR_START, YEAR_END, path)


# Order histories


def payer_order_history(spark: SparkSession, folder: str) -> DataFrame:
    return order_history.payer_order_history(_tables(spark, folder), HISTORY_PAYER, HISTORY_CLIENT)


def order_history_all(spark: SparkSession, folder: str) -> DataFrame:
    return order_history.order_history_all(_tables(spark, folder))


def order_event_log(spark: SparkSession, folder: str) -> DataFrame:
    return timelines.order_event_log(_tables(spark, folder))


# Analytics over the analysis year


def client_weekly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.client_weekly_volume(_tables(spark, folder), YEAR_START, YEAR_END)


def client_conversion_rates(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.client_conversion_rates(_tables(spark, folder), YEAR_START, YEAR_END)


def client_currency_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.client_currency_monthly_volume(_tables(spark, folder))


def client_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.client_status_breakdown(_tables(spark, folder), YEAR_START, YEAR_END)


def client_ticket_rates(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.client_ticket_rates(_tables(spark, folder), YEAR_START, YEAR_END)


def client_appeal_reason_shares(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.client_appeal_reason_shares(_tables(spark, folder), YEAR_START, YEAR_END)


def engine_success_rates(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.engine_success_rates(_tables(spark, folder), YEAR_START, YEAR_END)


def daily_active_cohort_size(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_active_cohort_size(_tables(spark, folder).invoice, YEAR_START, YEAR_END)


def weekly_active_payers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weekly_active_payers(_tables(spark, folder).invoice, YEAR_START, YEAR_END)


def client_daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    return timelines.client_daily_balance(_tables(spark, folder))


def failed_payin_recovery(spark: SparkSession, folder: str) -> DataFrame:
    return timelines.failed_payin_recovery(_tables(spark, folder).invoice, YEAR_START, YEAR_END)


def payer_dispute_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.payer_dispute_profile(_tables(spark, folder), YEAR_START, YEAR_END)


def payer_monthly_retention(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.payer_monthly_retention(_tables(spark, folder).invoice)


def payer_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.payer_net_flow(_tables(spark, folder), YEAR_START, YEAR_END)


def payer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.payer_lifetime_summary(_tables(spark, folder))


def payer_cross_client_activity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.payer_cross_client_activity(_tables(spark, folder), YEAR_START, YEAR_END)


def payer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.payer_concentration(_tables(spark, folder), YEAR_START, YEAR_END)


def failure_causes_by_client_day(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.failure_causes_by_client_day(_tables(spark, folder).invoice, YEAR_START, YEAR_END)


def error_code_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.error_code_frequencies(_tables(spark, folder).invoice, YEAR_START, YEAR_END)


def appeal_reason_by_failure_cause(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.appeal_reason_by_failure_cause(_tables(spark, folder), YEAR_START, YEAR_END)


def ticket_outcomes_by_client_day(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ticket_outcomes_by_client_day(_tables(spark, folder).ticket, YEAR_START, YEAR_END)


def operator_ticket_load(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.operator_ticket_load(_tables(spark, folder).ticket, YEAR_START, YEAR_END)


def appeal_resolution_latency(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.appeal_resolution_latency(_tables(spark, folder), YEAR_START, YEAR_END)


def ticket_response_latency(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ticket_response_latency(_tables(spark, folder), YEAR_START, YEAR_END)


def client_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.client_volume_anomalies(_tables(spark, folder), YEAR_START, YEAR_END)


def approx_distinct_payers_by_client_day(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_payers_by_client_day(_tables(spark, folder), YEAR_START, YEAR_END)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_amount_quantiles(_tables(spark, folder), YEAR_START, YEAR_END)


# Data quality


def duplicate_ticket_rows(spark: SparkSession, folder: str) -> DataFrame:
    return data_quality.duplicate_ticket_rows(_tables(spark, folder).ticket)


def invalid_ticket_info_rows(spark: SparkSession, folder: str) -> DataFrame:
    return data_quality.invalid_ticket_info_rows(_tables(spark, folder).ticket)


def orphan_order_references(spark: SparkSession, folder: str) -> DataFrame:
    return data_quality.orphan_order_references(_tables(spark, folder))


def order_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return data_quality.order_id_collisions(_tables(spark, folder))


def client_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return data_quality.client_name_collisions(_tables(spark, folder).table("client"))


# Ingest


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    out = job_folder(spark, "warehouse", folder)
    return jobs.warehouse_refresh(spark, ingest.raw_sources(spark, folder), _tables(spark, folder), AS_OF, out)


def invoice_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.invoice_ingest(spark, _raw(spark, folder, "invoice"), job_folder(spark, "ingest", folder))


def withdraw_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.withdraw_ingest(spark, _raw(spark, folder, "withdraw"), job_folder(spark, "ingest", folder))


def ticket_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ticket_ingest(spark, _raw(spark, folder, "ticket"), job_folder(spark, "ingest", folder))


def appeal_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.appeal_ingest(spark, _raw(spark, folder, "appeal"), job_folder(spark, "ingest", folder))


# Continuously maintained tables, driven over the source files available now


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return streaming.table_stream(spark, folder, name, pattern=f"{name}.parquet")


def _maintain(spark: SparkSession, folder: str, job: str, result: DataFrame, keys, mode: str = "update") -> DataFrame:
    base = job_folder(spark, job, folder)
    table = ChangeLogTable(spark, f"{base}/table", keys)
    streaming.run_to_table(result, table, f"{base}/checkpoint", mode)
    return streaming.read_table(table, result)


def stream_active_payers(spark: SparkSession, folder: str) -> DataFrame:
    result = streaming.active_payer_stream(_stream(spark, folder, "invoice"), AS_OF)
    return _maintain(spark, folder, "stream_active_payers", result, ["payer_id"], "append")


def stream_client_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    result = streaming.client_daily_orders(_stream(spark, folder, "invoice"), _stream(spark, folder, "withdraw"))
    return _maintain(spark, folder, "stream_client_daily_orders", result, ["client_id", "currency_id", "order_type", "day"])


def stream_latest_ticket_upsert(spark: SparkSession, folder: str) -> DataFrame:
    result = tickets.latest_ticket_keys(_stream(spark, folder, "ticket"))
    keys = _maintain(spark, folder, "stream_latest_ticket", result, ["order_id"])
    return tickets.decode_latest_ticket(keys)


def stream_ticket_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    result = streaming.ticket_outcome_counts(_stream(spark, folder, "ticket"))
    return _maintain(spark, folder, "stream_ticket_outcome_counts", result, ["client_id", "failed_flg"])


def stream_failure_cause_counts(spark: SparkSession, folder: str) -> DataFrame:
    result = streaming.failure_cause_counts(_stream(spark, folder, "invoice"))
    return _maintain(spark, folder, "stream_failure_cause_counts", result, ["day", "failed_cause"])


def stream_payer_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    result = streaming.payer_order_totals(_stream(spark, folder, "invoice"), _stream(spark, folder, "withdraw"))
    return _maintain(spark, folder, "stream_payer_order_totals", result, ["payer_id"])


# Durations


def appeal_resolution_curve(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.appeal_resolution_curve(_tables(spark, folder))


def payin_attempt_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.payin_attempt_sessions(_tables(spark, folder).invoice)


def engine_outages(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.engine_outages(_tables(spark, folder))
