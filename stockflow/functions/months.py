"""Calendar arithmetic on months encoded as yyyyMM integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.config import MonthRange

ALL_MONTHS = MonthRange(100001, 999912)

# A month column name or a yyyyMM literal.
Month = str | int


def is_month(month: Month, within: MonthRange = ALL_MONTHS) -> Column:
    """Check that a month is valid and in range; 202213 is between 202201 and 202301 but invalid."""
    in_range = f"{month} >= {within.first} AND {month} <= {within.last}"
    return F.expr(f"{in_range} AND {month} % 100 >= 1 AND {month} % 100 <= 12")


def year_of(month: Month) -> Column:
    """Extract the year from a valid month."""
    return F.expr(f"int({month} DIV 100)")


def year_and_month(month: Month) -> tuple[Column, Column]:
    """Split a valid month into the columns `ano` and `mes`."""
    return year_of(month).alias("ano"), F.expr(f"{month} % 100 AS mes")


def format_period(month: Month) -> Column:
    """Truncate a number to six characters and zero-pad a one-digit month: 20221 -> '202201'."""
    period = f"left(string({month}), 6)"
    return F.expr(
        f"if(length({period}) = 5, overlay({period} PLACING '0' FROM 5 FOR 0), {period})"
    )


def split_period(period: str) -> tuple[Column, Column]:
    """Parse characters 1-4 as `ano` and 5-6 as `mes` without validation. Missing parts are null."""
    year, month = (
        f"int(nullif(substr({period}, {span}), ''))" for span in ("1, 4", "5, 2")
    )
    return F.expr(f"{year} AS ano"), F.expr(f"{month} AS mes")


def to_ordinal(month: Month) -> Column:
    """Convert a valid month to an ordinal, where consecutive months differ by one."""
    return F.expr(f"int({month} DIV 100) * 12 + {month} % 100 - 1")


def from_ordinal(ordinal: str) -> Column:
    """Convert an ordinal from `to_ordinal` back to a yyyyMM month."""
    return F.expr(f"int({ordinal} DIV 12) * 100 + {ordinal} % 12 + 1")


def months_between(start: Month, end: Month) -> Column:
    """Count calendar months between two valid months; negative if `end` precedes `start`."""
    return to_ordinal(end) - to_ordinal(start)


def month_array(months: MonthRange) -> Column:
    """Return an ordered array of all months in the range."""
    return F.expr(f"array({', '.join(map(str, months))})")


def explode_months(months: MonthRange) -> Column:
    """Generate one row for each month in the range."""
    return F.explode(month_array(months))
