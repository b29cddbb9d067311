"""Latest row per key, as an aggregation.

Choosing one row per key by an ordering is written as ``max`` over a struct
whose leading fields are the ordering, instead of a ``row_number`` window.
The aggregate combines map-side before the shuffle, so a key holding a large
share of all rows sends one partial row per input partition rather than all
of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
    nulls_greatest: bool = True,
) -> DataFrame:
    """One row per ``keys`` holding ``payload`` of the row with the greatest ``order``.

    ``order`` is compared left to right. With ``nulls_greatest`` a NULL in an
    ordering column ranks above every value (as NULLs sort first in a
    descending order); otherwise below. Rows equal on the whole ordering are
    resolved by the payload values, so make the ordering total when that
    matters.
    """
    fields = []
    for i, column in enumerate(order):
        flag = column.isNull() if nulls_greatest else column.isNotNull()
        fields += [flag.alias(f"_o{i}n"), column.alias(f"_o{i}")]
    fields += [F.col(c).alias(c) for c in payload]
    best = F.max(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])
