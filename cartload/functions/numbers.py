"""Deterministic sums and ratios that do not depend on how Spark partitions the rows."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_DECIMAL = "decimal(38, 0)"
_HIGH_SCALE_DECIMAL = "decimal(38, 22)"
_INTEGER_RANGE = 2.0**64


class Money(NamedTuple):
    """An amount split into three separately summed parts, as no decimal type fits every double.

    Floating-point addition is order-dependent, so ``whole`` and ``fraction`` are decimals wide
    enough to sum any table. ``excess`` holds multiples of 2^64 and infinity, and is otherwise 0.
    """

    excess: Column
    whole: Column
    fraction: Column

    @classmethod
    def of(cls, amount: Column) -> "Money":
        """Split ``amount`` into its parts. All parts are null if it is null or NaN."""
        amount = F.nanvl(amount, F.lit(None))
        remainder = F.nanvl(amount % _INTEGER_RANGE, F.lit(0.0))
        whole = remainder - remainder % 1
        # Decimal modulo is slow. Any non-integer double of magnitude >= 1 fits these two types.
        difference = remainder.cast("decimal(37, 21)") - whole.cast("long").cast(
            "decimal(16, 0)"
        )
        fraction = (
            F.when(remainder == whole, 0)
            .when(whole == 0, remainder.cast(_HIGH_SCALE_DECIMAL))
            .otherwise(difference.cast(_HIGH_SCALE_DECIMAL))
        )
        return cls(
            amount - remainder,
            whole.cast(_INTEGER_DECIMAL),
            fraction.cast(_HIGH_SCALE_DECIMAL),
        )

    def summed(self) -> "Money":
        """Aggregate function: sum each part, returning null parts if there are no amounts."""
        return Money(*map(F.sum, self))

    def as_double(self) -> Column:
        precise_sum = F.try_add(
            self.whole.try_cast("decimal(15, 0)"), self.fraction.cast("decimal(37, 22)")
        )
        # Spark keeps six decimal places of a wider sum, more than a double has at that magnitude.
        wide_sum = self.whole + self.fraction
        return self.excess + F.coalesce(
            precise_sum.cast("double"), wide_sum.cast("double")
        )


def money_sum(column: str) -> Column:
    """Aggregate function: sum the amounts, ignoring null and NaN. Return 0 if there are none."""
    return F.coalesce(Money.of(F.col(column)).summed().as_double(), F.lit(0.0))


def rounded_money(total: Money, divisor: Column) -> Column:
    """Divide ``total`` by an integer ``divisor``, rounding half up to cents."""
    excess, whole, fraction = total
    # Every half cent is a whole number of mills (0.001), so further digits cannot affect rounding.
    floor_mills, ceil_mills = (
        whole * 1000 + (round_fn(fraction, 3) * 1000).cast(_INTEGER_DECIMAL)
        for round_fn in (F.floor, F.ceil)
    )
    mills = F.when(floor_mills < 0, ceil_mills).otherwise(floor_mills)
    return F.try_divide(excess, divisor) + rounded_ratio(
        mills, divisor * 1000, places=2
    )


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two integers in decimal arithmetic, rounding half up.

    Returns null unless the denominator is positive.
    """
    scale = 10**places
    dividend = F.abs(numerator.cast(_INTEGER_DECIMAL)) * scale
    divisor = denominator.cast(_INTEGER_DECIMAL)
    dividend = dividend * 2 + divisor
    divisor = divisor * 2
    magnitude = (dividend - dividend % divisor) / divisor / scale
    return F.when(
        denominator > 0,
        F.when(numerator < 0, -magnitude).otherwise(magnitude).cast("double"),
    )


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))
