"""Amount and frequency detection rules for batch and streaming DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cardsieve.functions.scores import holds
from cardsieve.functions.times import (
    EPOCH,
    format_duration,
    from_instant,
    interval,
    to_instant,
    window_start,
)
from cardsieve.operators.keyed import lookup_join, add_membership_flags, filter_not_null
from cardsieve.rules import AMOUNT_REASON, DEFAULT_RULES, FREQUENCY_REASON, Rules
from cardsieve.schemas import AMOUNT, OFFSET

EVENT_INSTANT_COLUMN = "event_instant"
USER_WINDOW_KEY = ("user_id", "window_start")


def amount_alerts(payments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the payments above the amount threshold, with a ``reason`` column."""
    return payments.filter(rules.is_large()).withColumn("reason", lit(AMOUNT_REASON))


def alerts_by_location(
    payments: DataFrame, thresholds: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply the amount rule with a ``threshold`` per location_code, falling back to the threshold in ``rules``."""
    joined = lookup_join(
        payments, thresholds.select("location_code", "threshold"), ["location_code"]
    )
    with_threshold = joined.withColumn(
        "threshold", coalesce("threshold", lit(rules.amount_threshold).cast(AMOUNT))
    )
    return with_threshold.filter("amount > threshold").withColumn(
        "reason", lit(AMOUNT_REASON)
    )


def filter_valid_payments(
    payments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the payments that pass the amount rule, regardless of the frequency rule."""
    return payments.filter(rules.is_valid())


@dataclass(frozen=True)
class EventTimeConverter:
    """Converts event times to and from the instants used by Spark's watermarks and windows.

    Spark's initial watermark is the 1970 epoch, so earlier messages would be dropped as late. Instants are therefore
    shifted forward by an offset large enough to move every event time past the epoch. The offset is a multiple of
    ``step``, the window slide interval, which keeps windows aligned.
    """

    rules: Rules
    step: timedelta

    def with_watermark(self, events: DataFrame) -> DataFrame:
        """Filter to events with a usable time and add it as the watermarked ``event_instant`` column."""
        instant = to_instant(col("event_time") + self._lead)
        valid_events = events.filter(self.rules.has_usable_time()).withColumn(
            EVENT_INSTANT_COLUMN, instant
        )
        return valid_events.withWatermark(
            EVENT_INSTANT_COLUMN, format_duration(self.rules.allowed_lateness)
        )

    def with_window_bounds(
        self, df: DataFrame, window_col: str = "window"
    ) -> DataFrame:
        """Replace a window over ``event_instant`` with timezone-naive window_start and window_end columns."""
        bounds = {
            f"window_{bound}": from_instant(col(window_col)[bound]) - self._lead
            for bound in ("start", "end")
        }
        return df.withColumns(bounds).drop(window_col)

    @property
    def _lead(self) -> Column:
        return interval(
            ((EPOCH - datetime.min + self.rules.allowed_lateness) // self.step + 1)
            * self.step
        )


def window_counts(
    transactions: DataFrame, length: timedelta, measures: Sequence[Column] = ()
) -> DataFrame:
    """Compute txn_count and ``measures`` per user and window. Null users form one group; null times are dropped."""
    windowed = filter_not_null(transactions, "txn_time").withColumn(
        "window_start", window_start("txn_time", length)
    )
    # A join may push down this same filter. Applying it up front lets all consumers of the counts reuse one shuffle.
    return (
        filter_not_null(windowed, "window_start")
        .groupBy(*USER_WINDOW_KEY)
        .agg(count("*").alias("txn_count"), *measures)
    )


def frequency_alerts(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply the batch frequency rule, returning user_id, window_start, txn_count and reason per flagged window."""
    flagged = window_counts(transactions, rules.batch_window).filter(
        rules.is_frequent()
    )
    return flagged.withColumn("reason", lit(FREQUENCY_REASON))


def live_frequency_alerts(
    events: DataFrame, rules: Rules = DEFAULT_RULES, slide: timedelta | None = None
) -> DataFrame:
    """Apply the streaming frequency rule to decoded messages, using sliding windows if ``slide`` is set.

    On a stream each alert is emitted once, when the watermark closes its window and evicts its state. Its
    msg_offset is that of the last message counted, so it is unique across tumbling windows.
    """
    converter = EventTimeConverter(rules, slide or rules.live_window)
    window = F.window(
        EVENT_INSTANT_COLUMN,
        format_duration(rules.live_window),
        format_duration(converter.step),
    )
    counts = (
        converter.with_watermark(events)
        .groupBy("user_id", window)
        .agg(count("*").alias("txn_count"), F.max(OFFSET).alias(OFFSET))
    )
    return converter.with_window_bounds(counts.filter(rules.is_frequent())).withColumn(
        "reason", lit(FREQUENCY_REASON)
    )


def with_rule_flags(
    df: DataFrame, transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add is_large and in_burst flags to ``df``, which holds some or all of ``transactions``.

    A flag is false when any value its rule needs is null.
    """
    windowed = df.withColumn(
        "window_start", window_start("txn_time", rules.batch_window)
    )
    with_burst_flag = add_membership_flags(
        windowed, USER_WINDOW_KEY, in_burst=frequency_alerts(transactions, rules)
    )
    return with_burst_flag.withColumn("is_large", holds(rules.is_large())).drop(
        "window_start"
    )
