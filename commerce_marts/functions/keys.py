"""Grouping keys and shared predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CANCELLED = "cancelled"


def is_kept_status(status: Column) -> Column:
    """Orders the statistics count: status present and not exactly 'cancelled'.

    The comparison is case-sensitive and untrimmed, so 'CANCELLED' is kept and
    a NULL status is dropped.
    """
    return status.isNotNull() & (status != F.lit(CANCELLED))


def trimmed(text: Column) -> Column:
    """The text without white space of any kind around it."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def country_key(country: Column) -> Column:
    """Trimmed, upper-cased country; 'UNKNOWN' when missing or empty."""
    key = F.upper(trimmed(country))
    return F.when(key.isNull() | (key == ""), F.lit("UNKNOWN")).otherwise(key)


def category_key(category: Column) -> Column:
    """Trimmed, lower-cased product category; 'unknown' when missing or empty."""
    key = F.lower(trimmed(category))
    return F.when(key.isNull() | (key == ""), F.lit("unknown")).otherwise(key)


def email_key(email: Column) -> Column:
    """Trimmed, lower-cased email; NULL when missing or empty."""
    key = F.lower(trimmed(email))
    return F.when(key == "", F.lit(None)).otherwise(key)
