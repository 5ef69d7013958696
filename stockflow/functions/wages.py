"""Column expressions for parsing wages into integer cents and summing them exactly."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.columns import ColumnOrName, to_column, quotient, total

MONEY_TOTAL_TYPE = "decimal(28,2)"

_STANDARD_WAGE_PATTERN = r"^[0-9]{1,12}+,[0-9]{2}\z"
_DECIMAL_COMMA_PATTERN = (
    r"^-?(?=[0-9,])(?:[0-9]*+|[0-9]{1,3}(?:\.[0-9]{3})++)(?:,[0-9]++)?\z"
)
_INTEGER_CENTS_PATTERN = r"^ *[+-]?0*[0-9]{1,14} *\z"
_CENT = Decimal("0.01")
_SUM_SPLIT_BASE = 10**7


def _remove_substring(text: Column, substring: str) -> Column:
    return F.replace(text, F.lit(substring), F.lit(""))


def wage_cents(text: ColumnOrName = "salario") -> Column:
    """Parse a wage with a decimal comma and optional thousands dots: '1.412,5' -> 141250 cents.

    Half cents round away from zero. Other formats, and amounts of 10^12 or more, return null.
    """
    text = to_column(text)
    amount = F.replace(_remove_substring(text, "."), F.lit(","), F.lit(".")).try_cast(
        "decimal(14,2)"
    )
    # Fast path: 90% of wages take the first branch, which avoids decimal arithmetic.
    return F.when(
        text.rlike(_STANDARD_WAGE_PATTERN),
        _remove_substring(text, ",").try_cast("bigint"),
    ).when(text.rlike(_DECIMAL_COMMA_PATTERN), (amount * 100).cast("bigint"))


def literal_wage_cents(text: ColumnOrName = "salario") -> Column:
    """Parse a wage in literal mode: strip all dots and commas and treat the result as cents.

    This is only correct for exactly two decimal places: '1412,5' is parsed as 141.25.
    """
    digits = _remove_substring(_remove_substring(to_column(text), "."), ",")
    return F.when(digits.rlike(_INTEGER_CENTS_PATTERN), digits.try_cast("bigint"))


def cents_to_decimal(cents: ColumnOrName) -> Column:
    """Convert a single wage in cents to a decimal amount."""
    return (to_column(cents).cast("decimal(18,0)") * _CENT).cast("decimal(18,2)")


def sum_cents_as_decimal(cents: ColumnOrName) -> Column:
    """Sum cents into an exact decimal amount, returning 0 for empty or all-null input.

    A wage has at most 14 digits. The high and low seven are summed separately as bigints, which is
    much faster than a wide decimal and fits 9 * 10^11 maximum wages per group without overflow.
    """
    high_sum = total(quotient(cents, _SUM_SPLIT_BASE)).cast("decimal(19,0)")
    low_sum = total(to_column(cents) % _SUM_SPLIT_BASE)
    return ((high_sum * _SUM_SPLIT_BASE + low_sum) * _CENT).cast(MONEY_TOTAL_TYPE)
