"""Parsing, cleaning and aggregation of numeric values from provider feeds."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.schemas import METRIC, outsized

# Spark's cast also accepts "2f", "0x1p3" and "inf", which are not valid numbers in any feed.
DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
# Between these magnitudes the warehouse decimal type preserves all 17 digits of a double.
EXACT_FROM, EXACT_BELOW = 1e-4, 1e6
_DIGITS = ", ".join(f"'{digit}', {digit}, '{digit}.0', {digit}" for digit in range(10))


def is_finite(value: Column) -> Column:
    """Return whether a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for any other input."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def lenient_count(value: Column) -> Column:
    """Convert a number or decimal string to an int, truncating toward zero.

    Return 0 for nulls, malformed input and values that overflow 32 bits.
    """
    text = value.cast("string")
    # Most counts are a single digit, and a map lookup is far cheaper than parsing.
    single_digit = F.try_element_at(F.expr(f"map({_DIGITS}, '', 0)"), text)
    return F.coalesce(single_digit, parse_number(text).try_cast("int"), F.lit(0))


def stored_metric(value: Column) -> Column:
    """Cast a double to the warehouse decimal type, or to null if it is non-finite or overflows."""
    return finite_or_null(value).try_cast(METRIC)


def stored_metrics(names: Iterable[str]) -> dict[str, Column]:
    """Cast numeric columns to decimals, each with an ``outsized`` fallback column.

    The fallback keeps the original double where the decimal could overflow or lose precision.
    """
    columns = {}
    for name in names:
        value = F.col(name).cast("double")
        is_exact = (value == 0) | (
            (F.abs(value) >= EXACT_FROM) & (F.abs(value) < EXACT_BELOW)
        )
        columns |= {
            outsized(name): F.when(~is_exact, finite_or_null(value)),
            name: stored_metric(F.col(name)),
        }
    return columns


def metric_value(df: DataFrame, name: str) -> Column:
    """Return a stored metric as a double.

    The originally loaded value is restored if ``df`` includes the metric's ``outsized`` column.
    """
    value = F.col(name).cast("double")
    return F.coalesce(outsized(name), value) if outsized(name) in df.columns else value


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def metric_total(df: DataFrame, name: str) -> Column:
    """Return the ``total`` of ``metric_value``. Values that fit the decimal type sum exactly."""
    if outsized(name) not in df.columns:
        return F.zeroifnull(apply_to_sum(name, lambda value: value.cast("double")))
    as_decimal = F.when(F.isnull(outsized(name)), F.col(name))
    return total(as_decimal).cast("double") + total(outsized(name))


def apply_to_sum(name: str, func: Callable[[Column], Column]) -> Column:
    """Build an aggregate that applies ``func`` to the sum of a metric of any numeric type.

    The sum is an exact decimal, falling back to a double only in groups with a value that does not
    fit the decimal type. An extreme outlier is therefore still counted, without reducing the
    precision of threshold comparisons in other groups.
    """
    as_decimal = F.col(name).try_cast(METRIC)
    exact = F.sum(as_decimal)
    overflow = F.sum(F.when(as_decimal.isNull(), F.col(name).cast("double")))
    return F.when(overflow.isNull(), func(exact)).otherwise(
        func(F.zeroifnull(exact) + overflow)
    )
