"""Transaction features for the models, defined as SQL expressions.

Every feature evaluates to a finite number, even when its inputs are null.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from cardsieve.functions.times import epoch_micros
from cardsieve.operators.keyed import filter_not_null, union_by_name
from cardsieve.operators.ordered import Ordering, RunningAggregate
from cardsieve.rules import Rules

# Linear spline knots for the log amount and for its deviation from the user's baseline.
AMOUNT_KNOTS = (2, 4, 6, 8, 10, 12)
BASELINE_KNOTS = (-3, 0, 3)

# Shrinkage prior: a baseline computed from this many transactions gets a weight of 0.5.
BASELINE_PRIOR = 2

SHORT_GAP_SECONDS = 900

# ln(1 + amount); 0 for refunds and null amounts.
LOG_AMOUNT = "log1p(greatest(double(amount), 0))"
# The log amount in integer thousandths, so that sums do not depend on summation order.
SCALED_LOG_AMOUNT = f"bigint({LOG_AMOUNT} * 1000)"
# The log amount minus the user's historical mean; null if the user has no history.
BASELINE_DEVIATION = f"({LOG_AMOUNT} - try_divide(history_level, history_count * 1000))"
# Log ratio of the user's mean time between transactions to the time since the previous one.
VELOCITY = "ln((usual_gap_seconds + 1) / (gap_seconds + 1))"

_HISTORY_COUNT = "zeroifnull(history_count)"


def add_user_history(transactions: DataFrame) -> DataFrame:
    """Add aggregates over each user's strictly earlier transactions; null if user_id or txn_time is null.

    history_count is the number of earlier transactions and history_level the sum of their scaled log
    amounts. gap_seconds is the time since the latest one and usual_gap_seconds the mean inter-arrival time.
    """
    valid = filter_not_null(transactions, "user_id", "txn_time").withColumn(
        "at", epoch_micros(col("txn_time"))
    )
    history = Ordering.balanced(
        valid, ["at"], per="user_id", tied_rows_id="transaction_id"
    ).accumulate(
        valid,
        history_count=RunningAggregate("sum", lit(1)),
        history_level=RunningAggregate("sum", expr(SCALED_LOG_AMOUNT)),
        first_at=RunningAggregate("min", col("at")),
        last_at=RunningAggregate("max", col("at")),
    )
    enriched = history.selectExpr(
        *transactions.columns,
        "history_count",
        "history_level",
        "(at - last_at) / 1e6 AS gap_seconds",
        "try_divide((at - first_at) / 1e6, history_count) AS usual_gap_seconds",
    )
    return union_by_name(
        [enriched, transactions.filter("user_id IS NULL OR txn_time IS NULL")]
    )


def payment_features(rules: Rules) -> dict[str, str]:
    """Return amount, time-of-day and user-baseline features. Requires history_count and history_level."""
    threshold = rules.amount_threshold
    hour_angle = "hour(txn_time) * 2 * pi() / 24"
    deviation = f"zeroifnull({BASELINE_DEVIATION}) * {_HISTORY_COUNT} / ({_HISTORY_COUNT} + {BASELINE_PRIOR})"
    return {
        "log_amount": LOG_AMOUNT,
        **{
            f"log_amount_bend_{i}": _hinge(LOG_AMOUNT, knot)
            for i, knot in enumerate(AMOUNT_KNOTS)
        },
        "is_not_positive": _indicator("amount IS NULL OR amount <= 0"),
        "is_whole_hundreds": _indicator("double(amount) % 100 = 0"),
        "is_just_below_threshold": _indicator(
            f"amount <= {threshold} AND amount > 0.8 * {threshold}"
        ),
        "clock_sine": f"zeroifnull(sin({hour_angle}))",
        "clock_cosine": f"zeroifnull(cos({hour_angle}))",
        "log_history": f"log1p({_HISTORY_COUNT})",
        "habit_distance": deviation,
        **{
            f"habit_distance_bend_{i}": _hinge(deviation, knot)
            for i, knot in enumerate(BASELINE_KNOTS)
        },
    }


def velocity_features() -> dict[str, str]:
    """Return velocity features based on the gap columns from ``add_user_history``."""
    is_short_gap = _indicator(f"gap_seconds <= {SHORT_GAP_SECONDS}")
    return {
        "pace": f"zeroifnull({VELOCITY})",
        "follows_closely": is_short_gap,
        "follows_closely_on_busy_account": f"{is_short_gap} * log1p({_HISTORY_COUNT})",
    }


def location_features() -> dict[str, str]:
    """Return features based on ``visits``, the user's historical transaction count at this location."""
    return {
        "away_from_home": f"({_HISTORY_COUNT} - zeroifnull(visits)) / ({_HISTORY_COUNT} + {BASELINE_PRIOR})"
    }


def _hinge(value: str, knot: float) -> str:
    return f"greatest({value} - ({knot}), 0)"


def _indicator(condition: str) -> str:
    return f"if({condition}, 1D, 0D)"
