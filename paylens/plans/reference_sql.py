"""DuckDB SQL stating what the ready-to-run reports return.

Each constant is one query over views named after the source tables
(``invoice``, ``withdraw``, ``ticket``, ``appeal`` and the lookup lists),
written independently of the Spark plans from the report definitions and
the standard reporting calendar (:mod:`paylens.plans.calendar`). The tests
run them in DuckDB and compare the rows with the Spark results.
"""

from __future__ import annotations

from paylens.plans.calendar import (
    AS_OF,
    HISTORY_CLIENT,
    HISTORY_PAYER,
    RESEARCH_END,
    RESEARCH_START,
    YEAR_END,
    YEAR_START,
    YTD_END,
    YTD_START,
)
from paylens.plans.merchant_reports import REPORTED_REASONS


def _ts(day) -> str:
    return f"TIMESTAMP '{day.isoformat()} 00:00:00'"


def _period(column: str, start, end) -> str:
    return f"({column} >= {_ts(start)} AND {column} < {_ts(end)} + INTERVAL 1 DAY)"


# Shared building blocks, as CTE bodies.

_INT_TEXT = "TRY_CAST(NULLIF(regexp_extract({x}, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT)"

UNIFIED = """
u_raw AS (
    SELECT id AS order_id, 'payin' AS order_type, CAST(payer_id AS VARCHAR) AS payer_id,
           client_id, currency_id, status_id, amount,
           engine_id IS NOT NULL AS banking_details_issued,
           status_id = 2 AS is_success, created_at
    FROM invoice
    UNION ALL
    SELECT id, 'payout',
           CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.payerInfo.userID') END,
           client_id, currency_id, status_id, amount,
           engine_ids IS NOT NULL, status_id = {payout_status}, created_at
    FROM withdraw
),
u AS (
    SELECT r.order_id, r.order_type, r.payer_id, r.client_id, c.name AS client_name,
           cl.system_name AS currency, r.status_id, r.amount, r.banking_details_issued,
           r.is_success, r.created_at
    FROM u_raw r
    JOIN currency_list cl ON cl.id = r.currency_id
    JOIN client c ON c.id = r.client_id
)"""

TICKETS = f"""
t_parsed AS (
    SELECT t.*,
           json_valid(ticket_info) AS info_valid,
           CASE WHEN json_valid(ticket_info) THEN json_extract_string(ticket_info, '$.orderID') END AS order_ref,
           CASE WHEN json_valid(ticket_info) THEN json_extract_string(ticket_info, '$.clientID') END AS client_ref,
           COALESCE(CASE WHEN json_valid(ticket_info)
                         THEN json_extract_string(ticket_info, '$.appealDeclineReasonID') IS NOT NULL END,
                    FALSE) AS has_decline_reason
    FROM ticket t
),
t_ref AS (
    SELECT *, NULLIF({_INT_TEXT.format(x='order_ref')}, 0) AS order_id FROM t_parsed
)"""

LATEST_TICKET = """
t_latest AS (
    SELECT order_id, has_decline_reason, created_at FROM (
        SELECT order_id, has_decline_reason, created_at,
               row_number() OVER (PARTITION BY order_id
                                  ORDER BY created_at DESC NULLS FIRST, has_decline_reason DESC) AS rn
        FROM t_ref WHERE order_id IS NOT NULL
    ) WHERE rn = 1
)"""

LATEST_APPEAL = """
a_latest AS (
    SELECT order_id, id, decline_reason_id, created_at, updated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
                                     ORDER BY COALESCE(updated_at, created_at) DESC NULLS FIRST, id DESC) AS rn
        FROM appeal
    ) WHERE rn = 1
)"""

ORDERS_WITH_APPEALS = """
owa AS (
    SELECT u.*, a.order_id IS NOT NULL AS has_appeal, r.display_name AS reason
    FROM u
    LEFT JOIN a_latest a ON a.order_id = u.order_id
    LEFT JOIN appeal_decline_reason_list r ON r.id = a.decline_reason_id
)"""

def _failure_cause_sql(prefix: str = "") -> str:
    from paylens.functions.failure_causes import (
        EXPIRED_CODE,
        EXPIRED_LABEL,
        NO_CODE_NO_TEXT,
        NOT_FAILED_LABEL,
        TEXT_RULES_AFTER_FALLBACKS,
        TEXT_RULES_BEFORE_FALLBACKS,
        UNKNOWN_LABEL,
        error_code_labels,
    )

    def q(text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    p = prefix
    arms = [f"WHEN {p}error_code = {code} THEN {q(label)}" for code, label in error_code_labels()]
    arms += [f"WHEN {p}fail_cause LIKE {q('%' + n + '%')} THEN {q(r)}" for n, r in TEXT_RULES_BEFORE_FALLBACKS]
    arms += [
        f"WHEN {p}fail_cause IS NULL AND {p}error_code IS NULL AND {p}status_id = {s} THEN {q(r)}"
        for s, r in NO_CODE_NO_TEXT
    ]
    arms += [f"WHEN {p}fail_cause LIKE {q('%' + n + '%')} THEN {q(r)}" for n, r in TEXT_RULES_AFTER_FALLBACKS]
    arms += [
        f"WHEN {p}error_code = {EXPIRED_CODE} THEN {q(EXPIRED_LABEL)}",
        f"WHEN {p}status_id IN (3, 4, 5) AND {p}engine_id IS NULL THEN {q(UNKNOWN_LABEL)}",
    ]
    body = "\n            ".join(arms)
    return (
        f"CASE WHEN {p}status_id IS NOT NULL AND {p}status_id <> 2 THEN CASE\n            {body}\n"
        f"            ELSE {q(NOT_FAILED_LABEL)} END END"
    )


def _with(*blocks: str, payout_status: int = 4) -> str:
    """A ``WITH`` clause of the given CTEs; ``{payout_status}`` is the pay-out success status."""
    return "WITH " + ",".join(b.replace("{payout_status}", str(payout_status)) for b in blocks)


ACTIVE_PAYERS = f"""
SELECT DISTINCT CAST(payer_id AS VARCHAR) AS payer_id FROM invoice
WHERE (status_id = 2 AND created_at >= {_ts(AS_OF)} - INTERVAL 30 DAY)
   OR created_at >= {_ts(AS_OF)} - INTERVAL 7 DAY
"""

_COHORT = f"""
cohort AS ({ACTIVE_PAYERS})"""

_STATS = f"""
stats AS (
    SELECT payer_id, currency, client_name, order_type,
           CAST(floor(datediff('day', DATE '{YTD_START}', CAST(created_at AS DATE)) / 7) AS INTEGER) AS week,
           COUNT(*) AS total_orders,
           CAST(COUNT(*) FILTER (WHERE is_success) AS BIGINT) AS success_orders,
           CAST(COALESCE(SUM(amount) FILTER (WHERE is_success), 0) AS DECIMAL(28,5)) AS amount_success,
           CAST(NULLIF(COUNT(*) FILTER (WHERE banking_details_issued), 0) AS BIGINT) AS banking_details_issued_count,
           MAX(created_at) AS last_order_date, MIN(created_at) AS first_order_date
    FROM u
    WHERE {_period('created_at', YTD_START, YTD_END)}
      AND payer_id IN (SELECT payer_id FROM cohort WHERE payer_id IS NOT NULL)
    GROUP BY ALL
)"""

_TICKET_STATS = f"""
tstats AS (
    SELECT o.payer_id, o.currency, o.client_name, o.order_type,
           CAST(floor(datediff('day', DATE '{YTD_START}', CAST(t.created_at AS DATE)) / 7) AS INTEGER) AS week,
           COUNT(*) AS tickets_count,
           CAST(COUNT(*) FILTER (WHERE t.has_decline_reason) AS BIGINT) AS count_rejected_tickets
    FROM t_latest t JOIN u o ON o.order_id = t.order_id
    WHERE {_period('t.created_at', YTD_START, YTD_END)}
      AND o.payer_id IS NOT NULL AND o.currency IS NOT NULL AND o.client_name IS NOT NULL
    GROUP BY ALL
)"""

_METRICS_TAIL = """
SELECT payer_id, currency, client_name, order_type, total_orders, success_orders, amount_success,
       banking_details_issued_count, last_order_date, first_order_date, tickets_count, count_rejected_tickets,
       CASE WHEN banking_details_issued_count = 0 THEN NULL
            ELSE CAST(success_orders AS DOUBLE) / banking_details_issued_count END AS conversion_payment,
       CAST(banking_details_issued_count AS DOUBLE) / total_orders AS conversion_issued
FROM m
WHERE payer_id IS NOT NULL AND currency IS NOT NULL AND client_name IS NOT NULL AND order_type IS NOT NULL
  AND success_orders > 0
"""

PAYER_METRICS = _with(UNIFIED, TICKETS, LATEST_TICKET, _COHORT, _STATS, _TICKET_STATS) + """,
m AS (
    SELECT s.payer_id, s.currency, s.client_name, s.order_type,
           CAST(SUM(s.total_orders) AS BIGINT) AS total_orders,
           CAST(SUM(s.success_orders) AS BIGINT) AS success_orders,
           CAST(COALESCE(SUM(s.amount_success), 0) AS DECIMAL(28,5)) AS amount_success,
           CAST(COALESCE(SUM(s.banking_details_issued_count), 0) AS BIGINT) AS banking_details_issued_count,
           MAX(s.last_order_date) AS last_order_date, MIN(s.first_order_date) AS first_order_date,
           CAST(COALESCE(SUM(t.tickets_count), 0) AS BIGINT) AS tickets_count,
           CAST(COALESCE(SUM(t.count_rejected_tickets), 0) AS BIGINT) AS count_rejected_tickets
    FROM stats s LEFT JOIN tstats t
      ON t.payer_id = s.payer_id AND t.currency = s.currency AND t.client_name = s.client_name
     AND t.order_type = s.order_type AND t.week = s.week
    GROUP BY ALL
)""" + _METRICS_TAIL

PAYER_METRICS_PERIOD_SCOPE = _with(UNIFIED, TICKETS, LATEST_TICKET, _COHORT, _STATS, _TICKET_STATS) + """,
sp AS (
    SELECT payer_id, currency, client_name, order_type,
           CAST(SUM(total_orders) AS BIGINT) AS total_orders,
           CAST(SUM(success_orders) AS BIGINT) AS success_orders,
           CAST(COALESCE(SUM(amount_success), 0) AS DECIMAL(28,5)) AS amount_success,
           CAST(COALESCE(SUM(banking_details_issued_count), 0) AS BIGINT) AS banking_details_issued_count,
           MAX(last_order_date) AS last_order_date, MIN(first_order_date) AS first_order_date
    FROM stats GROUP BY ALL
),
tp AS (
    SELECT payer_id, currency, client_name, order_type,
           SUM(tickets_count) AS tickets_count, SUM(count_rejected_tickets) AS count_rejected_tickets
    FROM tstats GROUP BY ALL
),
m AS (
    SELECT sp.*, CAST(COALESCE(tp.tickets_count, 0) AS BIGINT) AS tickets_count,
           CAST(COALESCE(tp.count_rejected_tickets, 0) AS BIGINT) AS count_rejected_tickets
    FROM sp LEFT JOIN tp
      ON tp.payer_id = sp.payer_id AND tp.currency = sp.currency AND tp.client_name = sp.client_name
     AND tp.order_type = sp.order_type
)""" + _METRICS_TAIL

PAYER_ORDER_STATS = _with(UNIFIED, _COHORT, _STATS) + "\nSELECT * FROM stats"

PAYER_TICKET_STATS = _with(UNIFIED, TICKETS, LATEST_TICKET, _TICKET_STATS) + "\nSELECT * FROM tstats"

UNIFIED_ORDERS = _with(UNIFIED) + "\nSELECT * FROM u"

ORDERS_IN_PERIOD = _with(UNIFIED) + f"\nSELECT * FROM u WHERE {_period('created_at', YTD_START, YTD_END)}"

LATEST_TICKET_PER_ORDER = (
    _with(TICKETS, LATEST_TICKET) + f"\nSELECT * FROM t_latest WHERE {_period('created_at', YTD_START, YTD_END)}"
)

ORDER_OWNERS = _with(UNIFIED, TICKETS) + """
SELECT order_id, payer_id, currency, client_name, order_type FROM u
WHERE order_id IN (SELECT order_id FROM t_ref WHERE order_id IS NOT NULL)"""

LATEST_APPEAL_PER_ORDER = _with(LATEST_APPEAL) + "\nSELECT * FROM a_latest"

ORDERS_WITH_APPEALS_SQL = _with(UNIFIED, LATEST_APPEAL, ORDERS_WITH_APPEALS, payout_status=2) + """
SELECT order_id, order_type, client_id, client_name, currency, status_id, amount, banking_details_issued,
       created_at, has_appeal, reason FROM owa"""

_OUTCOMES = f"""
outcomes AS (
    SELECT client_ref AS client_id,
           CASE WHEN has_decline_reason THEN 'reject' ELSE 'success' END AS failed_flg,
           order_ref AS order_id, created_at
    FROM t_ref
    WHERE status_id = 4 AND assigned_to IS NOT NULL AND assigned_to <> 0
      AND {_period('created_at', RESEARCH_START, RESEARCH_END)}
      AND client_ref IS NOT NULL AND client_ref <> '0'
)"""

TICKET_OUTCOMES = _with(TICKETS, _OUTCOMES) + "\nSELECT client_id, failed_flg, order_id FROM outcomes"

INVOICE_FAILURE_CAUSES = f"""
SELECT id AS order_id, status_id, error_code, {_failure_cause_sql()} AS failed_cause FROM invoice"""

_FAILED_CAUSES = f"""
fic AS (
    SELECT error_code, id AS order_id, {_failure_cause_sql()} AS failed_cause
    FROM invoice
    WHERE id IN (SELECT {_INT_TEXT.format(x='order_id')} FROM outcomes)
      AND status_id IS NOT NULL AND status_id <> 2 AND error_code IS NOT NULL AND error_code <> 0
)"""

FAILED_INVOICE_CAUSES = _with(TICKETS, _OUTCOMES, _FAILED_CAUSES) + "\nSELECT * FROM fic"

REJECTED_TICKET_CAUSES = _with(TICKETS, _OUTCOMES, _FAILED_CAUSES) + f"""
SELECT f.failed_cause, COUNT(*) AS count
FROM outcomes o JOIN fic f ON f.order_id = {_INT_TEXT.format(x='o.order_id')}
WHERE o.failed_flg = 'reject' AND f.failed_cause IS NOT NULL
GROUP BY f.failed_cause"""

_REASONS = REPORTED_REASONS


def _daily(payout_status: int) -> str:
    reasons = ",\n           ".join(
        f"CAST(COUNT(*) FILTER (WHERE reason = '{text}') AS BIGINT) AS {name}" for name, text in _REASONS
    )
    return _with(UNIFIED, LATEST_APPEAL, ORDERS_WITH_APPEALS, payout_status=2) + f""",
daily AS (
    SELECT client_id, client_name, currency,
           COUNT(*) AS orders_count,
           CAST(COUNT(*) FILTER (WHERE banking_details_issued) AS BIGINT) AS count_get_engine,
           CAST(COUNT(*) FILTER (WHERE (order_type = 'payin' AND status_id = 2)
                                    OR (order_type = 'payout' AND status_id = {payout_status})) AS BIGINT)
               AS orders_count_success,
           CAST(SUM(amount) FILTER (WHERE (order_type = 'payin' AND status_id = 2)
                                       OR (order_type = 'payout' AND status_id = {payout_status})) AS DECIMAL(28,5))
               AS amount_success,
           CAST(SUM(amount) AS DECIMAL(28,5)) AS amount,
           CAST(COUNT(*) FILTER (WHERE has_appeal) AS BIGINT) AS count_appeal,
           CAST(COUNT(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS count_reject_appeals,
           {reasons},
           order_type, CAST(created_at AS DATE) AS processing_date
    FROM owa
    WHERE {_period('created_at', RESEARCH_START, RESEARCH_END)}
    GROUP BY client_id, client_name, currency, order_type, CAST(created_at AS DATE)
)"""


CLIENT_DAILY_REPORT = _daily(2) + "\nSELECT * FROM daily"
CLIENT_DAILY_REPORT_PAYOUT_STATUS4 = _daily(4) + "\nSELECT * FROM daily"

_reason_sums = ",\n       ".join(f"CAST(COALESCE(SUM({name}), 0) AS BIGINT) AS {name}" for name, _ in _REASONS)
CLIENT_PERIOD_SUMMARY = _daily(2) + f"""
SELECT client_id, currency, order_type,
       CAST(COALESCE(SUM(orders_count), 0) AS BIGINT) AS orders_count,
       CAST(COALESCE(SUM(orders_count_success), 0) AS BIGINT) AS orders_count_success,
       CAST(COALESCE(SUM(amount_success), 0) AS DECIMAL(38,5)) AS amount_success,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,5)) AS amount,
       CAST(COALESCE(SUM(count_appeal), 0) AS BIGINT) AS count_appeal,
       {_reason_sums}
FROM daily
WHERE client_id IS NOT NULL AND currency IS NOT NULL AND order_type IS NOT NULL
GROUP BY client_id, currency, order_type"""

_HISTORY = _with(UNIFIED) + f""",
history AS (
    SELECT u.payer_id, u.order_id, u.client_name, u.currency, s.system_name AS status, u.amount,
           u.banking_details_issued, u.created_at, u.order_type,
           CASE WHEN u.order_type = 'payin' THEN (
               SELECT {_failure_cause_sql('i.')} FROM invoice i WHERE i.id = u.order_id) END AS failed_cause
    FROM u
    JOIN (SELECT 'payin' AS order_type, id, system_name FROM invoice_status_list
          UNION ALL SELECT 'payout', id, system_name FROM withdraw_status_list) s
      ON s.order_type = u.order_type AND s.id = u.status_id
)"""

ORDER_HISTORY_ALL = _HISTORY + "\nSELECT * FROM history"
PAYER_ORDER_HISTORY = _HISTORY + (
    f"\nSELECT * FROM history WHERE payer_id = '{HISTORY_PAYER}' AND client_name = '{HISTORY_CLIENT}'"
)

# Report name -> SQL.
BY_REPORT: dict[str, str] = {
    "active_payers": ACTIVE_PAYERS,
    "payer_metrics": PAYER_METRICS,
    "payer_metrics_period_scope": PAYER_METRICS_PERIOD_SCOPE,
    "payer_order_stats": PAYER_ORDER_STATS,
    "payer_ticket_stats": PAYER_TICKET_STATS,
    "unified_orders": UNIFIED_ORDERS,
    "orders_in_period": ORDERS_IN_PERIOD,
    "latest_ticket_per_order": LATEST_TICKET_PER_ORDER,
    "order_owners": ORDER_OWNERS,
    "latest_appeal_per_order": LATEST_APPEAL_PER_ORDER,
    "orders_with_appeals": ORDERS_WITH_APPEALS_SQL,
    "ticket_outcomes": TICKET_OUTCOMES,
    "invoice_failure_causes": INVOICE_FAILURE_CAUSES,
    "failed_invoice_causes": FAILED_INVOICE_CAUSES,
    "rejected_ticket_causes": REJECTED_TICKET_CAUSES,
    "client_daily_report": CLIENT_DAILY_REPORT,
    "client_daily_report_payout_status4": CLIENT_DAILY_REPORT_PAYOUT_STATUS4,
    "client_period_summary": CLIENT_PERIOD_SUMMARY,
    "order_history_all": ORDER_HISTORY_ALL,
    "payer_order_history": PAYER_ORDER_HISTORY,
}


# Analytics over the analysis year.

_YEAR = _period("created_at", YEAR_START, YEAR_END)
_WEEK = f"CAST(floor(datediff('day', DATE '{YEAR_START}', CAST(created_at AS DATE)) / 7) AS INTEGER)"
_MONTH = "CAST(date_trunc('month', created_at) AS DATE)"

CLIENT_WEEKLY_VOLUME = _with(UNIFIED) + f"""
SELECT client_id, currency, order_type, week, CAST(DATE '{YEAR_START}' + 7 * week AS DATE) AS week_start,
       COUNT(*) AS orders,
       CAST(COUNT(*) FILTER (WHERE is_success) AS BIGINT) AS success_orders,
       CAST(COALESCE(SUM(amount) FILTER (WHERE is_success), 0) AS DECIMAL(28,5)) AS success_amount,
       CAST(COUNT(*) FILTER (WHERE banking_details_issued) AS BIGINT) AS issued_orders
FROM (SELECT *, {_WEEK} AS week FROM u WHERE {_YEAR})
GROUP BY client_id, currency, order_type, week"""

CLIENT_CONVERSION_RATES = _with(UNIFIED) + f"""
SELECT client_id, currency, order_type, COUNT(*) AS total_orders,
       CAST(COUNT(*) FILTER (WHERE is_success) AS BIGINT) AS success_orders,
       CAST(COUNT(*) FILTER (WHERE banking_details_issued) AS BIGINT) AS issued_orders,
       CASE WHEN COUNT(*) FILTER (WHERE banking_details_issued) = 0 THEN NULL
            ELSE CAST(COUNT(*) FILTER (WHERE is_success) AS DOUBLE)
                 / COUNT(*) FILTER (WHERE banking_details_issued) END AS conversion_payment,
       CAST(COUNT(*) FILTER (WHERE banking_details_issued) AS DOUBLE) / COUNT(*) AS conversion_issued
FROM u WHERE {_YEAR}
GROUP BY client_id, currency, order_type"""

CLIENT_CURRENCY_MONTHLY_VOLUME = _with(UNIFIED) + f"""
SELECT client_id, currency, order_type, {_MONTH} AS month, COUNT(*) AS orders,
       CAST(COUNT(*) FILTER (WHERE is_success) AS BIGINT) AS success_orders,
       CAST(COALESCE(SUM(amount) FILTER (WHERE is_success), 0) AS DECIMAL(28,5)) AS success_amount,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,5)) AS amount
FROM u GROUP BY client_id, currency, order_type, {_MONTH}"""

CLIENT_STATUS_BREAKDOWN = _with(UNIFIED) + f"""
SELECT u.client_id, u.order_type, s.system_name AS status, COUNT(*) AS orders,
       CAST(COALESCE(SUM(u.amount), 0) AS DECIMAL(28,5)) AS amount
FROM u LEFT JOIN (SELECT 'payin' AS order_type, id, system_name FROM invoice_status_list
                  UNION ALL SELECT 'payout', id, system_name FROM withdraw_status_list) s
  ON s.order_type = u.order_type AND s.id = u.status_id
WHERE {_period('u.created_at', YEAR_START, YEAR_END)}
GROUP BY u.client_id, u.order_type, s.system_name"""

CLIENT_TICKET_RATES = _with(UNIFIED, TICKETS) + f"""
SELECT client_id, order_type, {_MONTH} AS month, COUNT(*) AS orders,
       CAST(COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM t_ref WHERE order_id IS NOT NULL)) AS BIGINT)
           AS ticketed_orders,
       CAST(COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM t_ref WHERE order_id IS NOT NULL)) AS DOUBLE)
           / COUNT(*) AS ticket_rate
FROM u WHERE {_YEAR}
GROUP BY client_id, order_type, {_MONTH}"""

CLIENT_APPEAL_REASON_SHARES = _with(UNIFIED, LATEST_APPEAL, ORDERS_WITH_APPEALS) + f"""
SELECT client_id, currency, order_type, reason, COUNT(*) AS appealed_orders,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY client_id, currency, order_type) AS share
FROM owa WHERE has_appeal AND {_YEAR}
GROUP BY client_id, currency, order_type, reason"""

ENGINE_SUCCESS_RATES = f"""
WITH e AS (
    SELECT engine_id, 'payin' AS order_type, status_id = 2 AS ok FROM invoice
    WHERE engine_id IS NOT NULL AND {_YEAR}
    UNION ALL
    SELECT unnest(list_distinct(list_filter(engine_ids, lambda x: x IS NOT NULL))), 'payout', status_id = 4
    FROM withdraw WHERE {_YEAR}
)
SELECT engine_id, order_type, COUNT(*) AS orders, CAST(COUNT(*) FILTER (WHERE ok) AS BIGINT) AS success_orders,
       CAST(COUNT(*) FILTER (WHERE ok) AS DOUBLE) / COUNT(*) AS success_rate
FROM e GROUP BY engine_id, order_type"""

DAILY_ACTIVE_COHORT_SIZE = f"""
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '{YEAR_START}', DATE '{YEAR_END}', INTERVAL 1 DAY) t(d)
)
SELECT days.day, COUNT(DISTINCT i.payer_id) AS active_payers
FROM days LEFT JOIN invoice i
  ON i.payer_id IS NOT NULL
 AND i.created_at < CAST(days.day AS TIMESTAMP) + INTERVAL 1 DAY
 AND ((i.status_id = 2 AND i.created_at >= CAST(days.day AS TIMESTAMP) - INTERVAL 30 DAY)
      OR i.created_at >= CAST(days.day AS TIMESTAMP) - INTERVAL 7 DAY)
GROUP BY days.day"""

WEEKLY_ACTIVE_PAYERS = f"""
WITH paid AS (SELECT payer_id, created_at FROM invoice WHERE status_id = 2 AND payer_id IS NOT NULL),
first AS (SELECT payer_id, MIN(created_at) AS first_at FROM paid GROUP BY payer_id),
weeks AS (SELECT CAST(w AS INTEGER) AS week FROM range(0, {(YEAR_END - YEAR_START).days // 7 + 1}) t(w)),
pw AS (SELECT DISTINCT payer_id, {_WEEK} AS week FROM paid WHERE {_YEAR})
SELECT weeks.week, CAST(DATE '{YEAR_START}' + 7 * weeks.week AS DATE) AS week_start,
       COUNT(pw.payer_id) AS paying_payers,
       CAST(COUNT(pw.payer_id) FILTER (
           WHERE CAST(floor(datediff('day', DATE '{YEAR_START}', CAST(f.first_at AS DATE)) / 7) AS INTEGER) = weeks.week)
           AS BIGINT) AS new_payers
FROM weeks LEFT JOIN pw ON pw.week = weeks.week LEFT JOIN first f ON f.payer_id = pw.payer_id
GROUP BY weeks.week"""

PAYER_MONTHLY_RETENTION = f"""
WITH pm AS (SELECT DISTINCT payer_id, {_MONTH} AS month FROM invoice WHERE status_id = 2 AND payer_id IS NOT NULL),
c AS (SELECT payer_id, MIN(month) AS cohort_month FROM pm GROUP BY payer_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, pm.month,
       CAST(date_diff('month', c.cohort_month, pm.month) AS INTEGER) AS months_since,
       s.cohort_size, COUNT(*) AS active_payers
FROM pm JOIN c USING (payer_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, pm.month, s.cohort_size"""

PAYER_NET_FLOW = _with(UNIFIED) + f"""
SELECT payer_id, currency,
       CAST(COALESCE(SUM(amount) FILTER (WHERE order_type = 'payin'), 0) AS DECIMAL(28,5)) AS payin_amount,
       CAST(COALESCE(SUM(amount) FILTER (WHERE order_type = 'payout'), 0) AS DECIMAL(28,5)) AS payout_amount,
       CAST(COALESCE(SUM(amount) FILTER (WHERE order_type = 'payin'), 0)
            - COALESCE(SUM(amount) FILTER (WHERE order_type = 'payout'), 0) AS DECIMAL(29,5)) AS net_amount
FROM u WHERE {_YEAR} AND is_success AND payer_id IS NOT NULL AND amount IS NOT NULL
GROUP BY payer_id, currency"""

PAYER_LIFETIME_SUMMARY = _with(UNIFIED) + """
SELECT payer_id, currency, COUNT(*) AS orders,
       CAST(COUNT(*) FILTER (WHERE order_type = 'payin') AS BIGINT) AS payin_orders,
       CAST(COUNT(*) FILTER (WHERE order_type = 'payout') AS BIGINT) AS payout_orders,
       CAST(COUNT(*) FILTER (WHERE is_success) AS BIGINT) AS success_orders,
       CAST(COALESCE(SUM(amount) FILTER (WHERE is_success), 0) AS DECIMAL(28,5)) AS success_amount,
       COUNT(DISTINCT client_id) AS clients, MIN(created_at) AS first_order_at, MAX(created_at) AS last_order_at
FROM u WHERE payer_id IS NOT NULL
GROUP BY payer_id, currency"""

PAYER_CROSS_CLIENT_ACTIVITY = _with(UNIFIED) + f"""
SELECT payer_id, COUNT(DISTINCT client_id) AS clients, COUNT(*) AS orders,
       list_sort(list(DISTINCT client_id)) AS client_ids
FROM u WHERE {_YEAR} AND payer_id IS NOT NULL
GROUP BY payer_id HAVING COUNT(DISTINCT client_id) >= 2"""

PAYER_CONCENTRATION = _with(UNIFIED) + f""",
pp AS (
    SELECT client_id, currency, payer_id, SUM(amount) AS amt FROM u
    WHERE {_YEAR} AND is_success AND payer_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY client_id, currency, payer_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY client_id, currency ORDER BY amt DESC, payer_id ASC) AS rn,
           SUM(amt) OVER (PARTITION BY client_id, currency) AS total
    FROM pp
)
SELECT client_id, currency, CAST(total AS DECIMAL(28,5)) AS success_amount, payer_id AS top_payer_id,
       CAST(amt AS DECIMAL(28,5)) AS top_payer_amount,
       CASE WHEN total = 0 THEN NULL ELSE CAST(amt AS DOUBLE) / CAST(total AS DOUBLE) END AS top_payer_share
FROM ranked WHERE rn = 1"""

FAILURE_CAUSES_BY_CLIENT_DAY = f"""
SELECT client_id, CAST(created_at AS DATE) AS day, failed_cause, COUNT(*) AS invoices
FROM (SELECT *, {_failure_cause_sql()} AS failed_cause FROM invoice WHERE {_YEAR})
WHERE failed_cause IS NOT NULL
GROUP BY client_id, CAST(created_at AS DATE), failed_cause"""

ERROR_CODE_FREQUENCIES = f"""
SELECT error_code, COUNT(*) AS invoices, COUNT(DISTINCT client_id) AS clients,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share
FROM invoice
WHERE {_YEAR} AND status_id IS NOT NULL AND status_id <> 2 AND error_code IS NOT NULL AND error_code <> 0
GROUP BY error_code"""

APPEAL_REASON_BY_FAILURE_CAUSE = _with(UNIFIED, LATEST_APPEAL, ORDERS_WITH_APPEALS) + f"""
SELECT (SELECT {_failure_cause_sql('i.')} FROM invoice i WHERE i.id = owa.order_id) AS failed_cause,
       reason, COUNT(*) AS orders
FROM owa WHERE order_type = 'payin' AND has_appeal AND {_YEAR}
GROUP BY ALL"""

_YEAR_OUTCOMES = f"""
youtcomes AS (
    SELECT client_ref AS client_id,
           CASE WHEN has_decline_reason THEN 'reject' ELSE 'success' END AS failed_flg,
           order_ref AS order_id, created_at
    FROM t_ref
    WHERE status_id = 4 AND assigned_to IS NOT NULL AND assigned_to <> 0
      AND {_YEAR} AND client_ref IS NOT NULL AND client_ref <> '0'
)"""

TICKET_OUTCOMES_BY_CLIENT_DAY = _with(TICKETS, _YEAR_OUTCOMES) + """
SELECT client_id, CAST(created_at AS DATE) AS day, COUNT(*) AS handled_tickets,
       CAST(COUNT(*) FILTER (WHERE failed_flg = 'reject') AS BIGINT) AS rejected_tickets,
       COUNT(DISTINCT order_id) AS distinct_orders
FROM youtcomes GROUP BY client_id, CAST(created_at AS DATE)"""

OPERATOR_TICKET_LOAD = _with(TICKETS) + f"""
SELECT assigned_to, {_MONTH} AS month, COUNT(DISTINCT id) AS tickets,
       COUNT(DISTINCT id) FILTER (WHERE status_id = 4) AS handled,
       COUNT(DISTINCT id) FILTER (WHERE status_id = 4 AND has_decline_reason) AS rejected
FROM t_ref WHERE {_YEAR} AND assigned_to IS NOT NULL AND assigned_to <> 0
GROUP BY assigned_to, {_MONTH}"""

APPEAL_RESOLUTION_LATENCY = _with(LATEST_APPEAL) + f"""
SELECT r.display_name AS reason, COUNT(*) AS appeals,
       CAST(COUNT(a.updated_at) AS BIGINT) AS resolved,
       AVG(date_diff('microsecond', a.created_at, a.updated_at) / 3600000000.0) AS avg_hours,
       MAX(date_diff('microsecond', a.created_at, a.updated_at) / 3600000000.0) AS max_hours
FROM a_latest a LEFT JOIN appeal_decline_reason_list r ON r.id = a.decline_reason_id
WHERE {_period('a.created_at', YEAR_START, YEAR_END)}
GROUP BY r.display_name"""

TICKET_RESPONSE_LATENCY = _with(UNIFIED, TICKETS) + f""",
ft AS (SELECT order_id, MIN(created_at) AS first_ticket FROM t_ref
       WHERE order_id IS NOT NULL AND created_at IS NOT NULL GROUP BY order_id)
SELECT u.client_id, u.order_type, COUNT(*) AS ticketed_orders,
       AVG(date_diff('microsecond', u.created_at, ft.first_ticket) / 3600000000.0) AS avg_hours,
       MAX(date_diff('microsecond', u.created_at, ft.first_ticket) / 3600000000.0) AS max_hours
FROM u JOIN ft ON ft.order_id = u.order_id
WHERE {_period('u.created_at', YEAR_START, YEAR_END)}
GROUP BY u.client_id, u.order_type"""

CLIENT_VOLUME_ANOMALIES = _with(UNIFIED) + f""",
daily AS (
    SELECT client_id, currency, CAST(created_at AS DATE) AS day, SUM(amount) AS amt
    FROM u WHERE {_YEAR} AND is_success GROUP BY ALL
),
pairs AS (SELECT DISTINCT client_id, currency FROM daily),
series AS (
    SELECT p.client_id, p.currency, CAST(d.d AS DATE) AS day, COALESCE(CAST(x.amt AS DOUBLE), 0.0) AS amount
    FROM pairs p
    CROSS JOIN generate_series(DATE '{YEAR_START}', DATE '{YEAR_END}', INTERVAL 1 DAY) d(d)
    LEFT JOIN daily x ON x.client_id = p.client_id AND x.currency = p.currency AND x.day = CAST(d.d AS DATE)
),
scored AS (
    SELECT *, AVG(amount) OVER w AS baseline_mean, STDDEV_POP(amount) OVER w AS baseline_sd
    FROM series
    WINDOW w AS (PARTITION BY client_id, currency ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT client_id, currency, day, amount, baseline_mean, baseline_sd FROM scored
WHERE day >= DATE '{YEAR_START}' + 28 AND baseline_sd > 0 AND amount > baseline_mean + 3 * baseline_sd"""

# Data quality.

DUPLICATE_TICKET_ROWS = """
SELECT id, ticket_info, status_id, assigned_to, created_at, COUNT(*) AS copies
FROM ticket GROUP BY ALL HAVING COUNT(*) >= 2"""

INVALID_TICKET_INFO_ROWS = f"""
WITH t AS (SELECT DISTINCT id, ticket_info FROM ticket),
c AS (
    SELECT id, ticket_info,
           CASE WHEN ticket_info IS NULL OR NOT json_valid(ticket_info) THEN 'not_json'
                WHEN json_type(ticket_info, '$.orderID') IS NULL THEN 'missing'
                WHEN json_type(ticket_info, '$.orderID') = 'NULL' THEN 'null'
                WHEN {_INT_TEXT.format(x="json_extract_string(ticket_info, '$.orderID')")} = 0 THEN 'zero'
                WHEN {_INT_TEXT.format(x="json_extract_string(ticket_info, '$.orderID')")} IS NULL THEN 'not_integer'
           END AS problem
    FROM t
)
SELECT * FROM c WHERE problem IS NOT NULL"""

ORPHAN_ORDER_REFERENCES = _with(TICKETS) + """
SELECT DISTINCT source, record_id, order_id FROM (
    SELECT 'appeal' AS source, id AS record_id, order_id FROM appeal
    UNION ALL
    SELECT 'ticket', id, order_id FROM t_ref WHERE order_id IS NOT NULL
) r
WHERE order_id NOT IN (SELECT id FROM invoice WHERE id IS NOT NULL)
  AND order_id NOT IN (SELECT id FROM withdraw WHERE id IS NOT NULL)"""

ORDER_ID_COLLISIONS = _with(TICKETS) + """
SELECT i.id AS order_id, i.created_at AS invoice_created_at, w.created_at AS withdraw_created_at,
       (SELECT COUNT(*) FROM t_ref t WHERE t.order_id = i.id) AS ticket_rows,
       (SELECT COUNT(*) FROM appeal a WHERE a.order_id = i.id) AS appeals
FROM invoice i JOIN withdraw w ON w.id = i.id"""

_WHITE = "[\\s\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
CLIENT_NAME_COLLISIONS = f"""
WITH k AS (
    SELECT id, name, lower(regexp_replace(name, '^{_WHITE}+|{_WHITE}+$', '', 'g')) AS name_key
    FROM client WHERE name IS NOT NULL
),
exact AS (SELECT name_key, name, COUNT(DISTINCT id) AS ids FROM k GROUP BY name_key, name)
SELECT k.name_key, list_sort(list(DISTINCT k.id)) AS client_ids,
       list_sort(list(DISTINCT k.name)) AS names,
       (SELECT MAX(ids) >= 2 FROM exact e WHERE e.name_key = k.name_key) AS exact_collision
FROM k GROUP BY k.name_key HAVING COUNT(DISTINCT k.id) >= 2"""

# Ingest: the accepted rows.

INVOICE_INGEST = """
SELECT * FROM invoice
WHERE id IS NOT NULL AND created_at IS NOT NULL
  AND id NOT IN (SELECT id FROM invoice WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)"""

WITHDRAW_INGEST = """
SELECT *, CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.payerInfo.userID') END AS payer_id,
       COALESCE(json_valid(extra) AND ltrim(extra) LIKE '{%', FALSE) AS extra_valid
FROM withdraw
WHERE id IS NOT NULL AND created_at IS NOT NULL
  AND id NOT IN (SELECT id FROM withdraw WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)"""

TICKET_INGEST = _with(TICKETS) + """
SELECT id, ticket_info, status_id, assigned_to, created_at, order_id, client_ref, has_decline_reason FROM t_ref"""

APPEAL_INGEST = """
SELECT * FROM appeal
WHERE id IS NOT NULL AND order_id IS NOT NULL AND created_at IS NOT NULL
  AND id NOT IN (SELECT id FROM appeal WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)"""

BY_REPORT.update(
    {
        "client_weekly_volume": CLIENT_WEEKLY_VOLUME,
        "client_conversion_rates": CLIENT_CONVERSION_RATES,
        "client_currency_monthly_volume": CLIENT_CURRENCY_MONTHLY_VOLUME,
        "client_status_breakdown": CLIENT_STATUS_BREAKDOWN,
        "client_ticket_rates": CLIENT_TICKET_RATES,
        "client_appeal_reason_shares": CLIENT_APPEAL_REASON_SHARES,
        "engine_success_rates": ENGINE_SUCCESS_RATES,
        "daily_active_cohort_size": DAILY_ACTIVE_COHORT_SIZE,
        "weekly_active_payers": WEEKLY_ACTIVE_PAYERS,
        "payer_monthly_retention": PAYER_MONTHLY_RETENTION,
        "payer_net_flow": PAYER_NET_FLOW,
        "payer_lifetime_summary": PAYER_LIFETIME_SUMMARY,
        "payer_cross_client_activity": PAYER_CROSS_CLIENT_ACTIVITY,
        "payer_concentration": PAYER_CONCENTRATION,
        "failure_causes_by_client_day": FAILURE_CAUSES_BY_CLIENT_DAY,
        "error_code_frequencies": ERROR_CODE_FREQUENCIES,
        "appeal_reason_by_failure_cause": APPEAL_REASON_BY_FAILURE_CAUSE,
        "ticket_outcomes_by_client_day": TICKET_OUTCOMES_BY_CLIENT_DAY,
        "operator_ticket_load": OPERATOR_TICKET_LOAD,
        "appeal_resolution_latency": APPEAL_RESOLUTION_LATENCY,
        "ticket_response_latency": TICKET_RESPONSE_LATENCY,
        "client_volume_anomalies": CLIENT_VOLUME_ANOMALIES,
        "duplicate_ticket_rows": DUPLICATE_TICKET_ROWS,
        "invalid_ticket_info_rows": INVALID_TICKET_INFO_ROWS,
        "orphan_order_references": ORPHAN_ORDER_REFERENCES,
        "order_id_collisions": ORDER_ID_COLLISIONS,
        "client_name_collisions": CLIENT_NAME_COLLISIONS,
        "invoice_ingest": INVOICE_INGEST,
        "withdraw_ingest": WITHDRAW_INGEST,
        "ticket_ingest": TICKET_INGEST,
        "appeal_ingest": APPEAL_INGEST,
    }
)

# Continuously maintained tables: their contents once all input is consumed.

STREAM_ACTIVE_PAYERS = ACTIVE_PAYERS

STREAM_CLIENT_DAILY_ORDERS = """
WITH o AS (
    SELECT client_id, currency_id, 'payin' AS order_type, created_at, amount, status_id = 2 AS ok FROM invoice
    UNION ALL
    SELECT client_id, currency_id, 'payout', created_at, amount, status_id = 4 FROM withdraw
)
SELECT client_id, currency_id, order_type, CAST(created_at AS DATE) AS day, COUNT(*) AS orders,
       CAST(COUNT(*) FILTER (WHERE ok) AS BIGINT) AS success_orders,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,5)) AS amount,
       CAST(COALESCE(SUM(amount) FILTER (WHERE ok), 0) AS DECIMAL(28,5)) AS success_amount
FROM o GROUP BY client_id, currency_id, order_type, CAST(created_at AS DATE)"""

STREAM_LATEST_TICKET_UPSERT = _with(TICKETS, LATEST_TICKET) + "\nSELECT * FROM t_latest"

STREAM_TICKET_OUTCOME_COUNTS = _with(TICKETS) + """
SELECT client_ref AS client_id, CASE WHEN has_decline_reason THEN 'reject' ELSE 'success' END AS failed_flg,
       COUNT(*) AS tickets
FROM t_ref
WHERE status_id = 4 AND assigned_to IS NOT NULL AND assigned_to <> 0 AND client_ref IS NOT NULL AND client_ref <> '0'
GROUP BY ALL"""

STREAM_FAILURE_CAUSE_COUNTS = f"""
SELECT CAST(created_at AS DATE) AS day, failed_cause, COUNT(*) AS invoices
FROM (SELECT created_at, {_failure_cause_sql()} AS failed_cause FROM invoice)
WHERE failed_cause IS NOT NULL GROUP BY ALL"""

STREAM_PAYER_ORDER_TOTALS = """
WITH o AS (
    SELECT CAST(payer_id AS VARCHAR) AS payer_id, created_at, status_id = 2 AS ok FROM invoice
    UNION ALL
    SELECT CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.payerInfo.userID') END,
           created_at, status_id = 4 FROM withdraw
)
SELECT payer_id, COUNT(*) AS orders, CAST(COUNT(*) FILTER (WHERE ok) AS BIGINT) AS success_orders,
       MAX(created_at) AS last_order_at
FROM o WHERE payer_id IS NOT NULL GROUP BY payer_id"""

BY_REPORT.update(
    {
        "stream_active_payers": STREAM_ACTIVE_PAYERS,
        "stream_client_daily_orders": STREAM_CLIENT_DAILY_ORDERS,
        "stream_latest_ticket_upsert": STREAM_LATEST_TICKET_UPSERT,
        "stream_ticket_outcome_counts": STREAM_TICKET_OUTCOME_COUNTS,
        "stream_failure_cause_counts": STREAM_FAILURE_CAUSE_COUNTS,
        "stream_payer_order_totals": STREAM_PAYER_ORDER_TOTALS,
    }
)

# Writing jobs: the rows they return.

INVOICE_DAILY_EXTRACT = f"""
SELECT *, CAST(created_at AS DATE) AS day FROM invoice WHERE {_YEAR}"""

BY_REPORT.update(
    {
        "invoice_daily_extract": INVOICE_DAILY_EXTRACT,
        "client_daily_report_restartable": CLIENT_DAILY_REPORT,
        "client_daily_report_csv_export": CLIENT_DAILY_REPORT,
        "merchant_research_run": CLIENT_PERIOD_SUMMARY,
        "payer_metrics_incremental_upsert": PAYER_METRICS,
        "payer_dashboard_refresh": PAYER_METRICS,
        "active_payers_refresh": ACTIVE_PAYERS,
    }
)

# Changes, balances and timelines.


def _active_on(days_before: int) -> str:
    day = f"({_ts(AS_OF)} - INTERVAL {days_before} DAY)"
    return (
        f"created_at < {day} + INTERVAL 1 DAY AND ((status_id = 2 AND created_at >= {day} - INTERVAL 30 DAY)"
        f" OR created_at >= {day} - INTERVAL 7 DAY)"
    )


ACTIVE_PAYER_CHANGES = f"""
SELECT CAST(payer_id AS VARCHAR) AS payer_id, CASE WHEN is_active THEN 'joined' ELSE 'left' END AS change,
       last_payin_at, last_success_at
FROM (
    SELECT payer_id, COALESCE(bool_or({_active_on(30)}), FALSE) AS was_active,
           COALESCE(bool_or({_active_on(0)}), FALSE) AS is_active,
           MAX(created_at) AS last_payin_at, MAX(created_at) FILTER (WHERE status_id = 2) AS last_success_at
    FROM invoice WHERE payer_id IS NOT NULL AND created_at < {_ts(AS_OF)} + INTERVAL 1 DAY GROUP BY payer_id
) WHERE was_active <> is_active"""

CLIENT_DAILY_BALANCE = f"""{_with(UNIFIED)}
SELECT client_id, currency, day, payin_amount, payout_amount,
       CAST(SUM(payin_amount - payout_amount) OVER (PARTITION BY client_id, currency ORDER BY day) AS DECIMAL(38,5)) AS balance
FROM (
    SELECT client_id, currency, CAST(created_at AS DATE) AS day,
           CAST(COALESCE(SUM(amount) FILTER (WHERE order_type = 'payin'), 0) AS DECIMAL(28,5)) AS payin_amount,
           CAST(COALESCE(SUM(amount) FILTER (WHERE order_type = 'payout'), 0) AS DECIMAL(28,5)) AS payout_amount
    FROM u WHERE is_success AND amount IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
)"""

FAILED_PAYIN_RECOVERY = f"""
WITH failed AS (
    SELECT payer_id, client_id, created_at, {_failure_cause_sql()} AS failed_cause
    FROM invoice WHERE {_YEAR} AND payer_id IS NOT NULL AND client_id IS NOT NULL
), waits AS (
    SELECT f.client_id, f.failed_cause, epoch_us(s.created_at) - epoch_us(f.created_at) AS waited
    FROM (SELECT * FROM failed WHERE failed_cause <> 'not failed') f
    ASOF LEFT JOIN (SELECT payer_id, client_id, created_at FROM invoice WHERE status_id = 2) s
    ON f.payer_id = s.payer_id AND f.client_id = s.client_id AND f.created_at < s.created_at
), counts AS (
    SELECT client_id, failed_cause, COUNT(*) AS failed_payins,
           COUNT(*) FILTER (WHERE waited <= 86400000000) AS recovered_payins,
           AVG(waited) FILTER (WHERE waited <= 86400000000) / 60000000 AS avg_minutes
    FROM waits GROUP BY ALL
)
SELECT client_id, failed_cause, failed_payins, recovered_payins,
       recovered_payins / failed_payins AS recovery_rate, avg_minutes FROM counts"""

ORDER_EVENT_LOG = f"""{_with(TICKETS)}, orders AS (
    SELECT id, 'payin' AS order_type, created_at FROM invoice UNION ALL SELECT id, 'payout', created_at FROM withdraw
), events AS (
    SELECT id AS order_id, order_type, 1 AS kind, 'order_created' AS event, id AS record_id, created_at AS event_at FROM orders
    UNION
    SELECT o.id, order_type, 2, 'appeal_created', a.id, a.created_at FROM orders o JOIN appeal a ON a.order_id = o.id
    UNION
    SELECT o.id, order_type, 3, 'appeal_updated', a.id, a.updated_at FROM orders o JOIN appeal a ON a.order_id = o.id
    UNION
    SELECT o.id, order_type, 4, 'ticket_created', t.id, t.created_at FROM orders o JOIN t_ref t ON t.order_id = o.id
)
SELECT order_id, order_type,
       row_number() OVER (PARTITION BY order_id, order_type ORDER BY event_at, kind, record_id NULLS FIRST) AS event_no,
       event, record_id, event_at
FROM events WHERE order_id IS NOT NULL AND event_at IS NOT NULL"""

PAYER_DISPUTE_PROFILE = f"""{_with(UNIFIED, LATEST_APPEAL, ORDERS_WITH_APPEALS, TICKETS, LATEST_TICKET)}, disputes AS (
    SELECT o.payer_id, o.has_appeal, o.reason, t.order_id IS NOT NULL AS has_ticket, t.has_decline_reason
    FROM owa o LEFT JOIN t_latest t ON t.order_id = o.order_id
    WHERE o.payer_id IS NOT NULL AND {_period('o.created_at', YEAR_START, YEAR_END)}
)
SELECT payer_id, COUNT(*) AS orders, COUNT(*) FILTER (WHERE has_appeal) AS appealed_orders,
       COUNT(reason) AS declined_appeals, COUNT(*) FILTER (WHERE reason = 'Поддельный чек') AS fake_receipts,
       COUNT(*) FILTER (WHERE has_ticket) AS ticketed_orders,
       COUNT(*) FILTER (WHERE has_decline_reason) AS rejected_tickets,
       COUNT(*) FILTER (WHERE has_appeal OR has_ticket) / COUNT(*) AS dispute_rate
FROM disputes GROUP BY payer_id HAVING COUNT(*) FILTER (WHERE has_appeal OR has_ticket) > 0"""

BY_REPORT.update(
    {
        "active_payer_changes": ACTIVE_PAYER_CHANGES,
        "client_daily_balance": CLIENT_DAILY_BALANCE,
        "failed_payin_recovery": FAILED_PAYIN_RECOVERY,
        "order_event_log": ORDER_EVENT_LOG,
        "payer_dispute_profile": PAYER_DISPUTE_PROFILE,
    }
)


APPEAL_RESOLUTION_CURVE = """
WITH orders AS (SELECT id, client_id FROM invoice UNION ALL SELECT id, client_id FROM withdraw),
latest AS (SELECT max(greatest(created_at, updated_at)) AS newest FROM appeal),
ended AS (
    SELECT client_id, greatest(floor((epoch_us(coalesce(updated_at, newest)) - epoch_us(created_at)) / 3600000000), 0)::BIGINT AS hours,
           count(*) AS ended, count(updated_at) AS resolved
    FROM appeal JOIN orders ON orders.id = order_id CROSS JOIN latest
    WHERE client_id IS NOT NULL GROUP BY ALL
),
risk AS (
    SELECT *, sum(ended) OVER (PARTITION BY client_id ORDER BY hours DESC)::BIGINT AS at_risk FROM ended
),
curve AS (
    SELECT *, product(1 - resolved / at_risk) OVER (PARTITION BY client_id ORDER BY hours) AS open_share FROM risk
)
SELECT client_id, hours, at_risk, resolved, open_share FROM curve WHERE resolved > 0
"""

PAYIN_ATTEMPT_SESSIONS = """
WITH marked AS (
    SELECT *, coalesce(lag(status_id) OVER w = 2, false) OR lag(id) OVER w IS NULL
              OR created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE AS begins
    FROM invoice WHERE payer_id IS NOT NULL AND client_id IS NOT NULL
    WINDOW w AS (PARTITION BY payer_id, client_id ORDER BY created_at, id)
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY payer_id, client_id ORDER BY created_at, id) AS purchase FROM marked
)
SELECT arg_min(id, (created_at, id)) AS first_order_id, payer_id, client_id, min(created_at) AS started_at,
       count(*) AS attempts, count(DISTINCT engine_id) AS engines,
       arg_max(coalesce(status_id, 0) = 2, (created_at, id)) AS is_paid,
       (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 60000000 AS minutes
FROM numbered GROUP BY payer_id, client_id, purchase
"""

BY_REPORT |= {
    "appeal_resolution_curve": APPEAL_RESOLUTION_CURVE,
    "payin_attempt_sessions": PAYIN_ATTEMPT_SESSIONS,
}
