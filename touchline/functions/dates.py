"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PREFIX_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?: |\z)"
SECONDS_PER_DAY = 86_400


def label_day(label: Column) -> Column:
    """Parse the date from a label such as "2023-08-12 Home-Away".

    Return null unless the text before the first space is a valid date in strict yyyy-MM-dd format.
    """
    return F.when(
        label.rlike(DATE_PREFIX_PATTERN), label_prefix(label).try_cast("date")
    )


def label_prefix(label: Column) -> Column:
    """Return the part of a label before the first space."""
    return F.substring_index(label, " ", 1)


def format_label_day(date_col: Column) -> Column:
    """Format a date as a label prefix.

    The result equals a label's ``label_prefix`` if and only if its ``label_day`` is this date.
    """
    return F.when(F.year(date_col).between(1, 9999), date_col.cast("string"))


def month_of(date_col: Column) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(date_col, "yyyy-MM")


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
