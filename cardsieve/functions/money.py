"""Exact sums and statistical moments of monetary amounts."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    sqrt,
    try_divide,
    try_mod,
    when,
    zeroifnull,
)

from cardsieve.schemas import TOTAL_TYPE

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_ROUNDING_MARGIN = 1e-9


def total(amount: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null amounts, or 0 if there are none."""
    return zeroifnull(F.sum(amount)).cast(TOTAL_TYPE)


def cents(amount_col: str = "amount") -> Column:
    """Convert an amount to whole cents, as a decimal so that sums and sums of squares cannot overflow."""
    return (col(amount_col) * 100).cast("decimal(12,0)")


@dataclass(frozen=True)
class Moments:
    """Mean and standard deviation of positive amounts, from their count, sum and sum of squares in cents.

    The naive variance formula suffers from catastrophic cancellation and can be nonzero even when all amounts
    are equal. To avoid this, the sums are first centered on the floor of the mean in cents using exact arithmetic.
    """

    count: Column
    cents: Column
    squares: Column

    @property
    def mean(self) -> Column:
        return try_divide(self.cents.cast("double"), self.count * 100)

    @property
    def stddev(self) -> Column:
        """Sample standard deviation; null for fewer than two amounts."""
        return self._stddev_cents / 100

    def limit(self, num_stddevs: float) -> Column:
        """Return the outlier threshold: the mean plus ``num_stddevs`` standard deviations."""
        mean_cents = try_divide(self.cents.cast("double"), self.count)
        return (mean_cents + num_stddevs * self._stddev_cents) / 100

    def is_exceeded_by(self, amount: Column, num_stddevs: float) -> Column:
        """Return whether the amount exceeds ``limit``.

        Decimal arithmetic is slow, so a floating-point lower bound on the threshold rules out most amounts first.
        """
        total_cents = self.cents.cast("double")
        safety_factor = 1 - _ROUNDING_MARGIN
        mean = try_divide(total_cents, self.count)
        variance = try_divide(
            safety_factor * self.squares.cast("double") - total_cents * mean,
            self.count - 1,
        )
        lower_bound = (
            safety_factor
            * (mean + num_stddevs * sqrt(greatest(variance, lit(0.0))))
            / 100
        )
        return when(amount > lower_bound, amount > self.limit(num_stddevs)).otherwise(
            False
        )

    @property
    def _stddev_cents(self) -> Column:
        remainder = try_mod(self.cents, self.count)
        floor_mean = try_divide(self.cents - remainder, self.count).cast(
            "decimal(12,0)"
        )
        centered_squares = (
            self.squares
            - floor_mean * (self.cents + remainder).cast(_INTEGER_DECIMAL_TYPE)
        ).cast("double")
        count = self.count.cast("double")
        centered_sum = remainder.cast("double")
        return sqrt(
            try_divide(
                count * centered_squares - centered_sum * centered_sum,
                count * (count - 1),
            )
        )
