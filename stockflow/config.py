"""Run configuration: the month range, census year and state to process."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

# Brazil's official state codes. The census uses the abbreviation; the feeds use the numeric code.
STATE_CODES = {
    "RO": 11,
    "AC": 12,
    "AM": 13,
    "RR": 14,
    "PA": 15,
    "AP": 16,
    "TO": 17,
    "MA": 21,
    "PI": 22,
    "CE": 23,
    "RN": 24,
    "PB": 25,
    "PE": 26,
    "AL": 27,
    "SE": 28,
    "BA": 29,
    "MG": 31,
    "ES": 32,
    "RJ": 33,
    "SP": 35,
    "PR": 41,
    "SC": 42,
    "RS": 43,
    "MS": 50,
    "MT": 51,
    "GO": 52,
    "DF": 53,
}


def month_to_ordinal(month: int) -> int:
    """Convert a yyyyMM month to an ordinal, where consecutive months differ by one."""
    return month // 100 * 12 + month % 100 - 1


def add_months(month: int, num_months: int) -> int:
    """Return the yyyyMM month `num_months` months after `month`."""
    year, offset = divmod(month_to_ordinal(month) + num_months, 12)
    return year * 100 + offset + 1


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of yyyyMM months."""

    first: int
    last: int

    def __post_init__(self) -> None:
        for month in (self.first, self.last):
            if not (100001 <= month <= 999912 and 1 <= month % 100 <= 12):
                raise ValueError(f"{month} is not a month written as yyyyMM")
        if self.first > self.last:
            raise ValueError(f"first month {self.first} follows last month {self.last}")

    def __len__(self) -> int:
        return month_to_ordinal(self.last) - month_to_ordinal(self.first) + 1

    def __iter__(self) -> Iterator[int]:
        return (add_months(self.first, offset) for offset in range(len(self)))


@dataclass(frozen=True)
class Run:
    """Configuration for one edition of the statistics. All dates are derived from `run_date`.

    Attributes:
        run_date: Edition date. Jobs never read the system clock, so every run is reproducible.
        state: Two-letter state abbreviation, or None for the whole country.
        excluded_education: Education codes excluded from the flows. The census has no code 80
            (postgraduate course), so those flows would have no matching opening stock.
        lag: Offset of the panel's lag column, in months.
        last_month: Last release month to include. Defaults to the latest as of the run date.
    """

    run_date: date
    state: str | None = None
    excluded_education: tuple[int, ...] = (80,)
    lag: int = 12
    last_month: int | None = None

    def __post_init__(self) -> None:
        if self.state is not None and self.state not in STATE_CODES:
            raise ValueError(
                f"unknown state {self.state!r}; use two capital letters, such as 'RJ'"
            )
        if self.lag < 1:
            raise ValueError("lag must be at least one month")

    @property
    def state_code(self) -> int | None:
        """Numeric state code used in the movement feeds."""
        return STATE_CODES.get(self.state)

    @property
    def census_year(self) -> int:
        """Year of the census that provides the panel's opening stock."""
        return self.run_date.year - 3

    @property
    def opening_month(self) -> int:
        """December of the census year."""
        return self.census_year * 100 + 12

    @property
    def months(self) -> MonthRange:
        """Flow months after the census, ending by default two months before the run date."""
        latest_month = add_months(self.run_date.year * 100 + self.run_date.month, -2)
        return MonthRange(
            add_months(self.opening_month, 1), self.last_month or latest_month
        )

    @property
    def panel_months(self) -> MonthRange:
        """The opening month followed by the flow months."""
        return MonthRange(self.opening_month, self.months.last)

    @property
    def scope(self) -> str:
        """Key of all settings that affect panel rows. Runs with equal scopes can share a store."""
        months = self.months
        excluded = sorted(self.excluded_education)
        return f"{months.first}-{months.last} state={self.state} without={excluded} lag={self.lag}"

    @property
    def lag_column(self) -> str:
        """Name of the panel's lagged stock column."""
        return f"estoque_lag_{self.lag}"


# Default run configurations for the named queries.
EDITION_DATE = date(2024, 12, 15)
STATE_RUN = Run(EDITION_DATE, "RJ")
NATIONAL_RUN = Run(EDITION_DATE)
NEW_YEAR_RUN = Run(date(2025, 1, 31), "RJ")
