"""The two fraud rules and their settings."""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from cardsieve.functions.times import interval

# Alert reason strings; downstream consumers match on them. The fallback is stored for a
# frequency alert that arrives without a reason.
AMOUNT_REASON = "Unusual Amount Detected"
FREQUENCY_REASON = "High Transaction Frequency"
FALLBACK_FREQUENCY_REASON = "High Frequency Transactions Detected"


@dataclass(frozen=True)
class Rules:
    """Settings for the amount rule and the frequency rule.

    The amount rule flags a payment above ``amount_threshold``. The frequency rule flags a user with
    more than ``count_threshold`` payments in one window. Windows are epoch-aligned and
    end-exclusive. The streaming detector waits ``allowed_lateness`` before closing a window.

    A single event time years in the future would advance the watermark and close every earlier window. If
    ``max_time_ahead`` is set, the streaming frequency rule ignores messages whose event time exceeds their
    arrival time by more than that.
    """

    amount_threshold: int | Decimal = 90000
    count_threshold: int = 3
    batch_window: timedelta = timedelta(minutes=5)
    live_window: timedelta = timedelta(minutes=15)
    allowed_lateness: timedelta = timedelta(minutes=15)
    max_time_ahead: timedelta | None = None

    def __post_init__(self) -> None:
        if min(self.batch_window, self.live_window) <= timedelta(0):
            raise ValueError("window lengths must be positive")
        if self.count_threshold < 0 or min(
            self.allowed_lateness, self.max_time_ahead or timedelta(0)
        ) < timedelta(0):
            raise ValueError(
                "the count threshold, the allowed lateness and the time ahead cannot be negative"
            )

    def is_large(self, amount_col: str = "amount") -> Column:
        """Check whether the amount exceeds the threshold. Spark orders NaN above every number; null yields null."""
        return col(amount_col) > self.amount_threshold

    def is_valid(self, amount_col: str = "amount") -> Column:
        """Check whether the amount is at most the threshold. Null yields null, so it is neither large nor valid."""
        return col(amount_col) <= self.amount_threshold

    def is_frequent(self, count_col: str = "txn_count") -> Column:
        """Check whether a window's payment count exceeds the threshold."""
        return col(count_col) > self.count_threshold

    def has_usable_time(self) -> Column:
        """Check whether a decoded message's event time is usable by the streaming frequency rule. Never null."""
        has_event_time = col("event_time").isNotNull()
        if self.max_time_ahead is None:
            return has_event_time
        return has_event_time & (
            col("event_time") <= col("arrived_at") + interval(self.max_time_ahead)
        )

    def route(self, amount_col: str = "amount") -> Column:
        """Return a payment's route under the amount rule: 'alert', 'valid', or 'none' if the amount is null."""
        return (
            when(self.is_large(amount_col), "alert")
            .when(self.is_valid(amount_col), "valid")
            .otherwise("none")
        )


DEFAULT_RULES = Rules()
