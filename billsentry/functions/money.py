"""Exact decimal arithmetic and formatting for monetary amounts, with no floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, nullif, regexp_replace, when

from billsentry.schema import TOTAL_TYPE


def coalesce_zero(amount: Column | str) -> Column:
    """Cast the amount to ``TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Aggregate function: sum the amounts, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def prorate(amount: Column, days: Column, total_days: Column) -> Column:
    """Return ``amount * days / total_days``, rounded to cents half away from zero.

    Day counts have at most six digits. Casting them to that precision gives the quotient a scale
    of nine, which is enough to distinguish an exact half cent from a value close to it.
    """
    return F.round(
        amount * days.cast("decimal(6,0)") / total_days.cast("decimal(6,0)"), 2
    )


def percent(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole`` rounded half to even at two decimals; null if ``whole`` is 0.

    High-precision decimal division keeps a scale of only six, which would cause double rounding,
    so the rounding direction is derived from the remainder.
    """
    dividend = (F.abs(part) * 10000).cast("decimal(34,2)")
    divisor = nullif(F.abs(whole), lit(0)).cast("decimal(34,2)")
    remainder = dividend % divisor
    hundredths = ((dividend - remainder) / divisor).cast("decimal(32,0)")
    round_up = (remainder * 2 > divisor) | (
        (remainder * 2 == divisor) & (hundredths % 2 == 1)
    )
    magnitude = (hundredths + round_up.cast("int")) * expr("0.01")
    return when((part < 0) == (whole < 0), magnitude).otherwise(magnitude * -1)


def format_decimal(value: Column) -> Column:
    """Format with two decimals and no exponent, dropping one trailing zero: 4.0, 3.1, 3.03."""
    return regexp_replace(value.cast("decimal(38,2)").cast("string"), "0$", "")
