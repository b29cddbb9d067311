"""Reports on how long things last: appeals until they are resolved, purchases
made of repeated pay-in attempts, and periods of an engine's success rate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import dates
from paylens.functions.failure_causes import SUCCESS_STATUS
from paylens.functions.measures import count_where
from paylens.operators.orders import PAYIN, PAYOUT, PAYOUT_SUCCESS_STATUS
from paylens.sources.tables import Tables

HOUR = 3_600_000_000
MINUTE = 60_000_000
SHIFT_PENALTY = 15.0


def appeal_resolution_curve(tables: Tables) -> DataFrame:
    """Share of each client's appeals still open after so many whole hours.

    Appeals without an update are open; they count as at risk up to the latest
    time in the appeal table and then leave the curve without lowering it (the
    Kaplan-Meier estimate). An order id used by both order types counts for both
    orders' clients. One row per client and duration at which appeals were resolved.
    """
    orders = tables.invoice.select(F.col("id").alias("order_id"), "client_id").unionByName(
        tables.withdraw.select(F.col("id").alias("order_id"), "client_id")
    )
    created, updated = dates.epoch_micros("created_at"), dates.epoch_micros("updated_at")
    appeals = tables.appeal.select("order_id", created.alias("created"), updated.alias("updated"))
    latest = appeals.agg(F.max(F.greatest("created", "updated"))).scalar()
    hours = F.greatest(F.floor((F.coalesce("updated", latest) - F.col("created")) / HOUR), F.lit(0)).cast("bigint")
    ended = (
        appeals.select("order_id", hours.alias("hours"), F.col("updated").isNotNull().alias("done"))
        .join(orders.where(F.col("client_id").isNotNull()), "order_id")
        .groupBy("client_id", "hours")
        .agg(F.count(F.lit(1)).alias("ended"), count_where(F.col("done")).alias("resolved"))
    )
    # One row per client and hour is left, so these windows stay small.
    by_hours = Window.partitionBy("client_id").orderBy("hours")
    curve = ended.withColumn(
        "at_risk", F.sum("ended").over(by_hours.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ).withColumn("open_share", F.product(1 - F.col("resolved") / F.col("at_risk")).over(by_hours))
    return curve.where(F.col("resolved") > 0).select("client_id", "hours", "at_risk", "resolved", "open_share")


def payin_attempt_sessions(invoice: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Purchases: each payer's pay-ins at a client, up to a success or a pause of over ``pause_minutes``.

    Rows are put in order within a day, and only one row per payer, client and
    day is carried across days, so a payer with very many pay-ins is spread
    over tasks. Pay-ins without payer or client are left out.
    """
    keys, day = ["payer_id", "client_id"], ["payer_id", "client_id", "day"]
    rows = invoice.where(F.col("payer_id").isNotNull() & F.col("client_id").isNotNull()).select(
        *keys, "id", "engine_id", "created_at",
        (F.coalesce("status_id", F.lit(0)) == SUCCESS_STATUS).alias("paid"),
        dates.day_of("created_at").alias("day"),
        dates.epoch_micros("created_at").alias("at"),
    )
    in_day = Window.partitionBy(*day).orderBy("at", "id")
    days = Window.partitionBy(*keys).orderBy("day")

    last = F.max(F.struct("at", "id", "paid"))
    before = rows.groupBy(*day).agg(last.alias("last")).select(*day, F.lag("last").over(days).alias("carried"))
    previous = F.coalesce(F.lag(F.struct("at", "id", "paid")).over(in_day), "carried")
    begins = (
        previous.isNull() | previous["paid"] | (F.col("at") - previous["at"] > pause_minutes * MINUTE)
    ).cast("bigint")
    marked = rows.join(before, day).withColumn("begins", begins).drop("carried")

    begun = marked.groupBy(*day).agg(F.sum("begins").alias("begun"))
    earlier = F.sum("begun").over(days) - F.col("begun")
    numbered = marked.join(begun.select(*day, earlier.alias("earlier")), day).withColumn(
        "purchase", F.col("earlier") + F.sum("begins").over(in_day)
    )
    found = numbered.groupBy(*keys, "purchase").agg(
        F.min(F.struct("at", "id", "created_at")).alias("first"),
        F.max(F.struct("at", "id", "paid")).alias("last"),
        F.count(F.lit(1)).alias("attempts"),
        F.size(F.collect_set("engine_id")).cast("bigint").alias("engines"),
    )
    return found.select(
        F.col("first.id").alias("first_order_id"),
        *keys,
        F.col("first.created_at").alias("started_at"),
        "attempts",
        "engines",
        F.col("last.paid").alias("is_paid"),
        ((F.col("last.at") - F.col("first.at")) / MINUTE).alias("minutes"),
    )


def success_periods(orders: np.ndarray, successes: np.ndarray, penalty: float = SHIFT_PENALTY) -> list[int]:
    """Where to cut a series of order and success counts into periods of one success rate each.

    Returns the first place of every period. The cuts make the likelihood of
    the successes, less ``penalty`` for each cut, as great as possible; of
    equally good divisions the one with fewest cuts is taken. A start that is
    already beaten by a later one can never win again and is dropped, so long
    series take little more than linear time.
    """
    n, s = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (orders, successes))

    def part(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return count * np.log(np.where(count > 0, count, 1) / np.where(total > 0, total, 1))

    best, cuts, origin = np.zeros(len(n)), np.zeros(len(n), dtype=np.int64), np.zeros(len(n), dtype=np.int64)
    best[0], cuts[0] = penalty, -1
    starts = np.array([0])
    for end in range(1, len(n)):
        total, good = n[end] - n[starts], s[end] - s[starts]
        reached = best[starts] + part(good, total) + part(total - good, total)
        ties = np.flatnonzero(reached >= reached.max() - 1e-9)
        chosen = ties[cuts[starts[ties]].argmin()]
        best[end], cuts[end], origin[end] = reached[chosen] - penalty, cuts[starts[chosen]] + 1, starts[chosen]
        starts = np.append(starts[reached >= best[end] - 1e-6], end)
    places, end = [], len(n) - 1
    while end > 0:
        end = int(origin[end])
        places.append(end)
    return places[::-1]


def engine_outages(tables: Tables, penalty: float = SHIFT_PENALTY) -> DataFrame:
    """Periods of each engine's success rate, and which of them were outages: below half of the rate before.

    Orders are counted per engine, order type and clock hour first. A task then
    gets one engine's hours, which grow with the time covered and not with the
    number of orders. A pay-out counts once for each of its engines.
    """
    payin = tables.invoice.where(F.col("engine_id").isNotNull()).select(
        "engine_id", F.lit(PAYIN).alias("order_type"), "created_at", (F.col("status_id") == SUCCESS_STATUS).alias("ok")
    )
    payout = tables.withdraw.select(
        F.explode(F.array_distinct(F.array_compact("engine_ids"))).alias("engine_id"),
        F.lit(PAYOUT).alias("order_type"),
        "created_at",
        (F.col("status_id") == PAYOUT_SUCCESS_STATUS).alias("ok"),
    )
    hour = F.floor(dates.epoch_micros("created_at") / HOUR).cast("bigint")
    hourly = payin.unionByName(payout).groupBy("engine_id", "order_type", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), count_where(F.col("ok")).alias("success_orders")
    )

    def periods(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("hour", ignore_index=True)
        first = success_periods(series["orders"].to_numpy(), series["success_orders"].to_numpy(), penalty)
        found = pd.DataFrame(
            {
                "engine_id": series["engine_id"].iloc[0],
                "order_type": series["order_type"].iloc[0],
                "period_no": range(1, len(first) + 1),
                "start": series["hour"].to_numpy()[first],
                "end": series["hour"].to_numpy()[[*(k - 1 for k in first[1:]), -1]],
                "orders": np.add.reduceat(series["orders"].to_numpy(), first),
                "success_orders": np.add.reduceat(series["success_orders"].to_numpy(), first),
            }
        )
        found["success_rate"] = found["success_orders"] / found["orders"]
        found["is_outage"] = found["success_rate"] < found["success_rate"].shift() / 2
        return found

    found = hourly.groupBy("engine_id", "order_type").applyInPandas(
        periods,
        "engine_id bigint, order_type string, period_no int, start bigint, end bigint, orders bigint,"
        " success_orders bigint, success_rate double, is_outage boolean",
    )
    return found.select(
        "engine_id", "order_type", "period_no",
        dates.from_epoch_micros(F.col("start") * HOUR).alias("start_hour"),
        dates.from_epoch_micros(F.col("end") * HOUR).alias("end_hour"),
        "orders", "success_orders", "success_rate", "is_outage",
    )
