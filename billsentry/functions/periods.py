"""Calendar months and quarters."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    datediff,
    expr,
    month,
    sequence,
    trunc,
    year,
)

DateColumn = Column | str


@dataclass(frozen=True)
class Grain:
    """A calendar granularity. Each period is identified by its start date."""

    name: str
    months: int

    def start(self, day: DateColumn) -> Column:
        """Return the first day of the period containing ``day``."""
        return trunc(day, self.name)

    def day_number(self, day: DateColumn) -> Column:
        """Return the 1-based position of ``day`` within its period."""
        return datediff(day, self.start(day)) + 1

    def shift(self, start: DateColumn, periods: int) -> Column:
        """Shift ``start`` forward by the given number of periods."""
        return add_months(start, periods * self.months)

    def series(self, first: DateColumn, last: DateColumn) -> Column:
        """Return the periods from ``first`` to ``last`` inclusive. Requires ``first <= last``."""
        return sequence(first, last, expr(f"interval {self.months} months"))


MONTH = Grain("month", 1)
QUARTER = Grain("quarter", 3)


def month_index(day: DateColumn) -> Column:
    """Return a sequential month number, for range windows over series with gaps."""
    return year(day) * 12 + month(day)
