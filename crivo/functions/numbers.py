"""Parsing of numbers and booleans from free text, and ratio calculations for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crivo.functions.text import PADDING, build_alternation

# English and Portuguese values that mean true in data dictionary exports.
TRUTHY_VALUES = ("Y", "YES", "SIM", "S", "TRUE", "VERDADE", "VERDADEIRO", "T", "ON")

_DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)"
# Captures the entire number if it is in scientific notation, and otherwise only the integer part, so that
# the decimal cast cannot round up a fraction such as .999...
_TRUNCATABLE = (
    rf"\A{PADDING}({_DECIMAL}[eE][+-]?\d++(?!\.)|[+-]?\d+)(?:\.\d*)?{PADDING}\z"
)
# Matches each mantissa digit after the 19th significant digit. These cannot affect a 64-bit integer part.
_SURPLUS_DIGIT = r"(\A[+-]?[0.]*+[1-9](?:\.?\d){18}\.?|\G(?!\A)\.?)\d"


def whole_number(text: Column) -> Column:
    """Parse a decimal string as a bigint, truncating toward zero. Return null on invalid input or overflow."""
    number = F.regexp_extract(text, _TRUNCATABLE, 1)
    # A double gives the magnitude cheaply for any exponent, whereas a decimal cast would expand every digit.
    magnitude = F.abs(number.try_cast("double"))
    unrounded = F.regexp_replace(number, _SURPLUS_DIGIT, r"$1\0").try_cast(
        "decimal(38,19)"
    )
    return (
        F.when(text.rlike(r"\A\d{1,18}\z"), text.cast("bigint"))
        .when(~text.rlike(_TRUNCATABLE), None)
        .when(magnitude < 0.5, 0)
        .when(magnitude < 1e19, unrounded.try_cast("bigint"))
    )


def truthy(text: Column) -> Column:
    """Check whether ``text`` is in ``TRUTHY_VALUES``, ignoring case, or is a number that truncates to non-zero."""
    return (
        F.when(
            text.rlike(
                rf"(?i)\A{PADDING}{build_alternation(TRUTHY_VALUES)}{PADDING}\z"
            ),
            True,
        )
        .when(text.rlike(_TRUNCATABLE), ~whole_number(text).eqNullSafe(0))
        .otherwise(False)
    )


def widen_count(count: Column | str) -> Column:
    """Cast a count to ``decimal(38,0)`` so that sums and products of data dictionary statistics do not overflow."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(38,0)")


def narrow_to_long(col_name: str) -> Column:
    """Cast a ``widen_count`` column to bigint for reporting, returning null on overflow."""
    return F.col(col_name).try_cast("bigint")


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is 0."""
    return F.coalesce(_ratio(part, total) * 100, F.lit(0.0))


def percent_valid(invalid: Column | str, total: Column | str) -> Column:
    """Return the percentage of ``total`` that is not ``invalid``, or 0 if ``total`` is 0."""
    return F.coalesce((1 - _ratio(invalid, total)) * 100, F.lit(0.0))


def format_decimals(number: Column | str, places: int = 2) -> Column:
    """Format a double with ``places`` decimals, applying half-even rounding to its exact binary value.

    Spark's other rounding functions use the double's shortest decimal representation instead, so they
    differ from C and Python formatting on values such as 2.675.
    """
    return F.call_function("format_number", number, F.lit("0." + "0" * places))


def _ratio(*terms: Column | str) -> Column:
    return F.try_divide(
        *(
            (F.col(term) if isinstance(term, str) else term).cast("double")
            for term in terms
        )
    )
