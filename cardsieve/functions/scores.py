"""Confusion matrix counts and classification metrics. All ratios treat 0/0 as 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def count_where(condition: Column, weight: Column | int = 1) -> Column:
    """Aggregate function: count the rows matching ``condition``, each weighted as ``weight`` transactions."""
    return zeroifnull(F.sum(when(condition, weight)))


def confusion_counts(
    label: Column, prediction: Column, weight: Column | int = 1
) -> Column:
    """Aggregate function: return a struct of tp, fp, fn and tn. Rows with a null label are ignored."""
    return struct(
        count_where(label & prediction, weight).alias("tp"),
        count_where(~label & prediction, weight).alias("fp"),
        count_where(label & ~prediction, weight).alias("fn"),
        count_where(~label & ~prediction, weight).alias("tn"),
    )


def precision(tp: str = "tp", fp: str = "fp") -> Column:
    return safe_divide(col(tp), col(tp) + col(fp))


def recall(tp: str = "tp", fn: str = "fn") -> Column:
    return safe_divide(col(tp), col(tp) + col(fn))


def f1(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> Column:
    return safe_divide(2 * col(tp), 2 * col(tp) + col(fp) + col(fn))


def fraud_scores() -> list[Column]:
    """Return precision, recall and F1 for the fraud class, computed from the tp, fp and fn columns."""
    return [
        precision().alias("precision_score"),
        recall().alias("recall_score"),
        f1().alias("f1_score"),
    ]


def wilson_lower_bound(successes: Column, trials: Column, z_score: float) -> Column:
    """Return the lower bound of the Wilson score interval for ``successes`` out of ``trials``."""
    z_squared = z_score**2
    margin = z_score * sqrt(
        safe_divide(successes, trials) * (trials - successes) + z_squared / 4
    )
    return (successes + z_squared / 2 - margin) / (trials + z_squared)


def holds(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))
