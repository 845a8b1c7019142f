"""Throttle each user's payment notifications so that they are at least a cooldown period apart.

Whether a payment triggers a notification depends on the whole chain of earlier notifications. This module uses
pointer jumping to avoid a sequential scan per user. A payment that follows a full cooldown of inactivity always
notifies. Each payment points to the first one that could notify after it, and each iteration doubles both the
resolved part of every chain and the distance the pointers span. A chain of n notifications therefore takes log n
joins of narrow rows, and no task has to hold a user's full history, or even a full day of it.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, min_by

from cardsieve.functions.money import total
from cardsieve.functions.times import MICROSECOND, epoch_micros
from cardsieve.operators.keyed import lookup_join
from cardsieve.operators.ordered import Ordering, RunningAggregate
from cardsieve.session import materialize

_TICK_KEY = ["user_id", "at"]


def throttle_notifications(payments: DataFrame, cooldown: timedelta) -> DataFrame:
    """Return one row per notifying payment, with the number of payments it suppresses and the total including its own.

    Payments are ordered by txn_time and transaction_id. A payment notifies if the user's last notification is
    at least ``cooldown`` old. user_id and txn_time must not be null.
    """
    if cooldown <= timedelta(0):
        raise ValueError("the quiet time must be positive")
    ticks = materialize(
        payments.groupBy("user_id", "txn_time")
        .agg(
            F.min("transaction_id").alias("first_id"),
            count("*").alias("txn_count"),
            total("amount").alias("amount"),
        )
        .withColumn("at", epoch_micros(col("txn_time")))
    )
    notifications = _find_notification_ticks(ticks, cooldown // MICROSECOND).withColumn(
        "sends_at", col("at")
    )
    ordering = Ordering.balanced(ticks, ["at"], per="user_id")
    return (
        ordering.accumulate(
            ticks.join(notifications, _TICK_KEY, "left"),
            sent_before=RunningAggregate("max", col("sends_at")),
        )
        .groupBy("user_id", coalesce("sends_at", "sent_before"))
        .agg(
            min_by("first_id", "at").alias("transaction_id"),
            F.min("txn_time").alias("txn_time"),
            (F.sum("txn_count") - 1).alias("folded_count"),
            total("amount").alias("total_amount"),
        )
        .select("transaction_id", "user_id", "txn_time", "folded_count", "total_amount")
    )


def _find_notification_ticks(ticks: DataFrame, cooldown_micros: int) -> DataFrame:
    """Return the ticks (distinct user and timestamp pairs) that trigger a notification."""
    # Emit each tick twice: at its own time, and at the end of its cooldown, where it sorts before any tick at that time.
    timeline = ticks.selectExpr(
        *_TICK_KEY,
        f"stack(2, at, true, at + {cooldown_micros}, false) AS (moment, is_tick)",
    )
    tick_time = expr("CASE WHEN is_tick THEN at END")
    adjacent_ticks = {
        "earlier": RunningAggregate("max", tick_time),
        "later": RunningAggregate("min", tick_time, "after"),
    }
    timeline = materialize(
        Ordering.balanced(timeline, ["moment", "is_tick"], per="user_id").accumulate(
            timeline, **adjacent_ticks
        )
    )

    notifications = timeline.filter(
        f"is_tick AND (earlier IS NULL OR at - earlier >= {cooldown_micros})"
    ).select(*_TICK_KEY)
    pointers = timeline.filter(
        f"NOT is_tick AND later - earlier < {cooldown_micros}"
    ).selectExpr(*_TICK_KEY, "later AS target")
    while not (
        reached := materialize(pointers.join(notifications, _TICK_KEY, "left_semi"))
    ).isEmpty():
        notifications = notifications.unionByName(
            reached.selectExpr("user_id", "target AS at")
        )
        next_hops = pointers.selectExpr("user_id", "at AS target", "target AS beyond")
        two_hop_pointers = lookup_join(
            pointers, next_hops, ["user_id", "target"], "inner"
        )
        pointers = materialize(
            two_hop_pointers.selectExpr(*_TICK_KEY, "beyond AS target")
        )
    return notifications
