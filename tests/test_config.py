"""Tests for run configuration and the dates derived from the run date."""

from __future__ import annotations

from datetime import date

import pytest

from stockflow.config import MonthRange, Run, add_months
from stockflow.plans.report import LONG_DATE, report_name


@pytest.mark.parametrize(
    ("run_date", "opening", "first", "last"),
    [
        (date(2024, 12, 15), 202112, 202201, 202410),
        (date(2024, 4, 30), 202112, 202201, 202402),
        (date(2025, 1, 31), 202212, 202301, 202411),
        (date(2025, 2, 1), 202212, 202301, 202412),
    ],
)
def test_run_derives_months_from_run_date_ignoring_day(run_date, opening, first, last):
    run = Run(run_date)
    assert (run.census_year, run.opening_month) == (opening // 100, opening)
    assert (run.months, run.panel_months) == (
        MonthRange(first, last),
        MonthRange(opening, last),
    )


def test_month_range_is_inclusive():
    assert list(MonthRange(202211, 202302)) == [202211, 202212, 202301, 202302]
    assert add_months(202201, -13) == 202012


@pytest.mark.parametrize(
    ("first", "last", "message"),
    [
        (202203, 202202, "follows last month"),
        (202213, 202301, "not a month"),
        (2022, 202301, "not a month"),
    ],
)
def test_invalid_month_ranges_are_rejected(first, last, message):
    with pytest.raises(ValueError, match=message):
        MonthRange(first, last)


def test_state_abbreviation_is_validated_and_mapped_to_code():
    assert Run(date(2024, 1, 1), "RJ").state_code == 33
    with pytest.raises(ValueError, match="unknown state"):
        Run(date(2024, 1, 1), "rj")


def test_runs_in_same_month_share_scope():
    assert Run(date(2024, 12, 1)).scope == Run(date(2024, 12, 31)).scope
    assert Run(date(2024, 12, 1)).scope != Run(date(2024, 11, 30)).scope


def test_report_names():
    assert report_name(2021, date(2024, 12, 5)) == "Estoque_2021_a_2024_acesso_05-12-24"
    assert report_name(2021, date(2024, 12, 5), LONG_DATE).endswith("acesso_05-12-2024")
