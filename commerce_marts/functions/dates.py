"""Date parsing and calendar buckets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"


def strict_date(col: Column) -> Column:
    """ISO text to a date; NULL stays NULL and bad text fails the job.

    The failure is explicit, so it does not depend on the session's ANSI setting.
    """
    parsed = F.try_to_date(col, ISO_DATE)
    bad = col.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("not an ISO date: "), col))).otherwise(parsed)


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def tolerant_date(col: Column) -> Column:
    """ISO text to a date; NULL, blank, malformed or impossible dates give NULL."""
    return F.try_to_date(col, ISO_DATE)


def month_start(col: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col, "month")


def week_start(col: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", col).cast("date")
