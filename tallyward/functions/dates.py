"""Date expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    month,
    trunc,
    unix_seconds,
    year,
)

from tallyward.functions.columns import ColumnLike

SECONDS_PER_DAY = 86_400
AGE_BUCKETS = ["ar_30", "ar_30_60", "ar_60_90", "ar_90"]
# The first aging bucket covers ages up to CURRENT_DAYS; the last covers ages over OVERDUE_DAYS.
CURRENT_DAYS, OVERDUE_DAYS = 30, 90


def utc_today() -> date:
    return datetime.now(UTC).date()


def to_utc_date(timestamp: ColumnLike) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_start(date_col: ColumnLike) -> Column:
    return trunc(date_col, "month")


def month_index(date_col: ColumnLike) -> Column:
    """Return an index that increases by one for each calendar month."""
    return year(date_col) * 12 + month(date_col)


def calendar_months_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return month_index(end) - month_index(start)


def age_in_days(date_col: ColumnLike, as_of: date | None) -> Column:
    """Return the number of days from ``date_col`` to ``as_of`` (today in UTC if None)."""
    return datediff(lit(as_of or utc_today()), date_col)


def age_buckets(age_days: Column) -> dict[str, Column]:
    """Return a predicate for each receivables aging bucket. A negative age counts as current."""
    middle_buckets = [
        age_days.between(CURRENT_DAYS + 1, 60),
        age_days.between(61, OVERDUE_DAYS),
    ]
    return dict(
        zip(
            AGE_BUCKETS,
            [age_days <= CURRENT_DAYS, *middle_buckets, age_days > OVERDUE_DAYS],
        )
    )


def is_created_between(start: datetime | None, end: datetime | None) -> Column:
    """Check whether ``created_date`` is in ``[start, end)``. Pass None to leave either side unbounded.

    A null ``created_date`` is treated as earlier than any timestamp.
    """
    created_date = col("created_date")
    at_or_after_start = lit(True) if start is None else created_date >= lit(start)
    before_end = (
        lit(True) if end is None else created_date.isNull() | (created_date < lit(end))
    )
    return at_or_after_start & before_end
