"""Column expressions that parse, clean and round numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, when

from tallyhouse.functions.text import matches

READING_TYPE = "decimal(38,10)"
_READING_LIMIT = 1e28

WHOLE_NUMBER = r"[+-]?\d+"
PLAIN_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"

# Patterns that a string must match to parse as each type. Spark's own casts are more
# lenient: they trim whitespace and accept "NaN", "1d" and "yes".
TYPE_PATTERNS = {
    "bigint": WHOLE_NUMBER,
    "double": rf"{PLAIN_DECIMAL}(?:[eE][+-]?\d+)?",
    "boolean": "(?i)true|false",
}


def parse_as(text: Column, data_type: str) -> Column:
    """Strictly parse text as bigint, double or boolean. Return null for invalid input."""
    return when(matches(text, TYPE_PATTERNS[data_type]), text.try_cast(data_type))


def nan_to_null(number: Column) -> Column:
    return when(~isnan(number), number)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < float("inf"), number)


def missing_to_zero(number: Column) -> Column:
    """Replace null and NaN with zero so they do not affect sums."""
    return coalesce(nan_to_null(number), lit(0.0))


def storable_or_null(number: Column) -> Column:
    """Null out the doubles that `to_reading` cannot represent, without the cost of a cast."""
    return when(F.abs(number) < _READING_LIMIT, number)


def to_reading(number: Column) -> Column:
    """Cast a measurement to its storage type (ten decimal places), or null if it does not fit."""
    return number.try_cast(READING_TYPE)


def parse_reading(text: Column) -> Column:
    """Parse a numeric string with any precision and exponent as `READING_TYPE`."""
    # Treat tiny values as zero: to round 1e-999999999, Spark would first expand all its digits.
    underflows = F.abs(text.try_cast("double")) < 1 / _READING_LIMIT
    return to_reading(when(underflows, "0").otherwise(text))


def reading_difference(later: Column, earlier: Column) -> Column:
    """Return `later - earlier` as a double, subtracting in decimal to avoid floating-point error.

    Spark only preserves a scale of 10 if the operands leave one digit of precision to spare.
    """
    exact_diff = later.try_cast("decimal(37,10)") - earlier.try_cast("decimal(37,10)")
    return coalesce(
        exact_diff.cast("double"), later.cast("double") - earlier.cast("double")
    )
