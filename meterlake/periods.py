"""Time ranges and the default dates of the tip study."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.times import timestamp_ntz_literal


@dataclass(frozen=True)
class Period:
    """A half-open interval of timezone-naive timestamps, ``start <= t < end``."""

    start: datetime
    end: datetime

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        """Return the period covering one calendar month."""
        return cls(
            datetime(year, month, 1), datetime(year + month // 12, month % 12 + 1, 1)
        )

    def contains(self, time_col: str) -> Column:
        """Return a predicate for rows whose ``time_col`` timestamp falls within the period."""
        return (F.col(time_col) >= timestamp_ntz_literal(self.start)) & (
            F.col(time_col) < timestamp_ntz_literal(self.end)
        )

    def has_day(self, date_col: str) -> Column:
        """Return a predicate for rows whose ``date_col`` falls within the period, with bounds truncated to dates."""
        return (F.col(date_col) >= self.start.date()) & (
            F.col(date_col) < self.end.date()
        )

    def months(self) -> range:
        """Return the months that overlap the period, each encoded as ``year * 12 + month``."""
        end_inclusive = max(self.end - timedelta(microseconds=1), self.start)
        return range(
            self.start.year * 12 + self.start.month,
            end_inclusive.year * 12 + end_inclusive.month + 1,
        )

    def month_partitions(self) -> Column:
        """Return a predicate for the ``year``/``month`` partitions that overlap the period."""
        return (F.col("year") * 12 + F.col("month")).between(
            self.months()[0], self.months()[-1]
        )


@dataclass(frozen=True)
class StudyDates:
    """The study's start and end dates and its train/validation/test split boundaries.

    Splitting by time rather than randomly avoids leakage from evaluating on trips adjacent to the training trips.
    """

    start: datetime
    valid_from: datetime
    test_from: datetime
    end: datetime

    def __post_init__(self) -> None:
        if not self.start <= self.valid_from <= self.test_from <= self.end:
            raise ValueError(f"the study's dates are out of order: {self}")

    @property
    def period(self) -> Period:
        """The full study period."""
        return Period(self.start, self.end)


STUDY = StudyDates(
    datetime(2024, 1, 1),
    datetime(2024, 3, 1),
    datetime(2024, 3, 16),
    datetime(2024, 4, 1),
)
REPORT_MONTH = Period.month(2024, 1)

# Export time of the operational records (logs, audit trail, billing data, storage listing).
RECORDS_AS_OF = datetime(2024, 5, 1)
BILLING_PERIOD = Period(STUDY.start, RECORDS_AS_OF)
