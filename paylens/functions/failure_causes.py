"""Why a pay-in failed: the ordered failure-cause rules.

The rules are tried in order and the first match wins:

1. a successful (status 2) or status-less order has no cause (NULL);
2. a known gateway error code gives its label (``error_code_labels.csv``);
3. gateway texts, case-sensitive substrings of ``fail_cause``;
4. status fallbacks for orders with neither code nor text;
5. code 2009 means the order expired;
6. a declined, errored or engine-less order with no engine is unexplained;
7. anything else is ``not failed``.

Code 2009 is not in the label table because the text rules outrank it.
The label table maps each code to one label: where a code had several
labels, the first one applies.
"""

from __future__ import annotations

import csv
import functools
from importlib import resources

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESS_STATUS = 2
EXPIRED_CODE = 2009

# Gateway texts (case-sensitive substrings of fail_cause) and their labels,
# in rule order.
TEXT_RULES_BEFORE_FALLBACKS = (
    ("temporarily blocked for", "Temporarily blocked for exceeded spam"),
    ("requests limit exceeded", "Requests limit exceeded"),
    ("ip is in API blacklist", "IP is in API Blacklist"),
    ("suspicious request", "Suspicious Request"),
    ("primary traffic blocked", "Primary traffic blocked"),
)
TEXT_RULES_AFTER_FALLBACKS = (
    ("ip is in Form blacklist", "IP is in Form Blacklist"),
)

# Orders with neither a code nor a text, by status.
NO_CODE_NO_TEXT = ((5, "No available engines"), (4, "Internal Error"))

EXPIRED_LABEL = "Order Expired"
UNKNOWN_LABEL = "Unknown Reason"
UNKNOWN_STATUSES = (3, 4, 5)
NOT_FAILED_LABEL = "not failed"


@functools.cache
def error_code_labels() -> tuple[tuple[int, str], ...]:
    """The error-code label table as ``(code, label)`` pairs, sorted by code."""
    text = resources.files("paylens.functions").joinpath("error_code_labels.csv").read_text(
        encoding="utf-8"
    )
    rows = csv.DictReader(text.splitlines())
    return tuple((int(row["error_code"]), row["label"]) for row in rows)


def error_code_label(error_code: Column) -> Column:
    """Label of a known error code; NULL for unknown codes and NULL."""
    pairs = []
    for code, label in error_code_labels():
        pairs += [F.lit(code), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), error_code)


def failure_cause(
    status_id: Column | str = "status_id",
    error_code: Column | str = "error_code",
    fail_cause: Column | str = "fail_cause",
    engine_id: Column | str = "engine_id",
) -> Column:
    """The failure cause of a pay-in, by the ordered rules of this module."""
    status, code, text, engine = (
        F.col(c) if isinstance(c, str) else c for c in (status_id, error_code, fail_cause, engine_id)
    )
    label = error_code_label(code)
    rule = F.when(label.isNotNull(), label)
    for needle, result in TEXT_RULES_BEFORE_FALLBACKS:
        rule = rule.when(text.contains(needle), F.lit(result))
    for status_value, result in NO_CODE_NO_TEXT:
        rule = rule.when(text.isNull() & code.isNull() & (status == status_value), F.lit(result))
    for needle, result in TEXT_RULES_AFTER_FALLBACKS:
        rule = rule.when(text.contains(needle), F.lit(result))
    rule = (
        rule.when(code == EXPIRED_CODE, F.lit(EXPIRED_LABEL))
        .when(status.isin(*UNKNOWN_STATUSES) & engine.isNull(), F.lit(UNKNOWN_LABEL))
        .otherwise(F.lit(NOT_FAILED_LABEL))
    )
    return F.when(status.isNotNull() & (status != SUCCESS_STATUS), rule)
