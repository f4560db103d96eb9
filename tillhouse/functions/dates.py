"""Date expressions that are independent of the session time zone."""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a period cannot end on {self.last}, before its start on {self.first}"
            )

    @classmethod
    def starting(cls, start_date: date, days: int) -> "Period":
        """Return a period of ``days`` days starting on ``start_date``."""
        return cls(start_date, start_date + timedelta(days - 1))

    @classmethod
    def before(cls, reference_date: date, days: int) -> "Period":
        """Return a period of ``days`` days ending the day before ``reference_date``."""
        return cls(reference_date - timedelta(days), reference_date - timedelta(1))

    @classmethod
    def month_of(cls, reference_date: date) -> "Period":
        """Return the calendar month containing ``reference_date``."""
        return cls.starting(
            reference_date.replace(day=1),
            monthrange(reference_date.year, reference_date.month)[1],
        )

    @property
    def length(self) -> int:
        return (self.last - self.first).days + 1

    def reaching_back(self, days: int) -> "Period":
        """Return a copy of this period with its start moved ``days`` days earlier."""
        return Period(self.first - timedelta(days), self.last)

    def holds(self, date_col: str = "sale_date") -> Column:
        """Return a range predicate for dates in this period that can be pushed down to the file scan."""
        return F.col(date_col).between(self.first, self.last)

    def each_day(self) -> Column:
        """Explode the period into one row per day."""
        return F.explode(F.sequence(F.lit(self.first), F.lit(self.last)))

    def each_month(self) -> Column:
        """Explode the period into one row per overlapping month, containing the month's start date."""
        month_start = F.lit(self.first.replace(day=1))
        return F.explode(
            F.sequence(month_start, F.lit(self.last), F.expr("INTERVAL 1 MONTH"))
        )


def month_of(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def sale_month() -> Column:
    """Return ``sale_date`` truncated to the month, aliased as ``sale_month``."""
    return month_of("sale_date").alias("sale_month")


def months_since(end: Column | str, start: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO day of the week (Monday = 1, Sunday = 7)."""
    return F.weekday(date_col) + 1


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, discarding any time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
