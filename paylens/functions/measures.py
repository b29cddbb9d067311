"""Aggregate and ratio expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def count_where(condition: Column) -> Column:
    """Rows where ``condition`` is true (NULL counts as false), as BIGINT."""
    return F.count_if(condition)


def sum_where(condition: Column, value: Column) -> Column:
    """Sum of ``value`` over rows where ``condition`` holds; NULL when none."""
    return F.sum(F.when(condition, value))


def zero_if_null(value: Column, data_type: T.DataType | None = None) -> Column:
    """``value`` with NULL replaced by 0, optionally cast to ``data_type``."""
    zero = F.lit(0)
    if data_type is not None:
        return F.coalesce(value.cast(data_type), zero.cast(data_type))
    return F.coalesce(value, zero)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
