"""Test indicator and audit queries on small datasets against hand-calculated values."""

from __future__ import annotations

import pytest
from pytest import approx

from stockflow.analytics import queries as analytics
from stockflow.config import NATIONAL_RUN, MonthRange
from stockflow.maintenance.queries import panel_restatement
from stockflow.models.queries import benchmarked_stock_panel
from stockflow.quality.queries import release_mix_drift
from tests.tables import link, movement, write_tables


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a query on the given tables and keys rows by leading columns."""

    def run_query(query, num_key_cols: int, **tables) -> dict[tuple, tuple]:
        rows = query(spark, write_tables(tmp_path, **tables)).collect()
        assert len({row[:num_key_cols] for row in rows}) == len(rows)
        return {row[:num_key_cols]: row[num_key_cols:] for row in rows}

    return run_query


def make_separation(**overrides) -> dict:
    return movement(saldo_movimentacao=-1, **overrides)


def test_mix_drift_detects_first_release_recoding_against_prior_year_baseline(answer):
    months = MonthRange(202101, 202410)
    rows = [movement(ano_mes=month) for month in months]
    rows += [
        movement(ano_mes=month, raca=2 if month < 202201 else 3) for month in months
    ] * 3
    result = answer(release_mix_drift, 2, movements=rows)
    assert len(result) == 34 * 4
    # 75% of records are recoded. Each month, another 1/12 of the rolling baseline reflects this.
    assert result[202201, "raca"] == (4, approx(0.75), "2", approx(-0.75))
    assert result[202205, "raca"][1] == approx(0.75 * 8 / 12)
    assert result[202301, "raca"][1] == result[202201, "sexo"][1] == 0


def test_benchmarking_distributes_residual_over_year_before_next_census(answer):
    links = [link()] * 10 + [link(ano=2022)] * 18 + [link(ano=2022, sexo="2")] * 12
    hires = [movement(ano_mes=202203)] * 2 + [movement(ano_mes=202302)]
    result = answer(benchmarked_stock_panel, 6, movements=hires, census_links=links)
    # The flow-based stock is 12 men against 18 in the census, so the adjustment is 0.5 per month.
    months = [(2021, 12), (2022, 2), (2022, 6), (2022, 12), (2023, 2)]
    men, women = (
        [result[*month, 330010, 7, 1, sex] for month in months] for sex in (1, 3)
    )
    assert men == [(10, 10), (10, 11), (12, 15), (12, 18), (13, 19)]
    assert women == [(0, 0), (0, 2), (0, 6), (0, 12), (0, 12)]


def test_job_reallocation_separates_creation_destruction_and_churn(answer):
    growing = [movement()] * 5 + [make_separation(ano_mes=202207)] * 2
    shrinking = [movement(secao="G")] + [make_separation(secao="G")] * 2
    # Job creation (3) and destruction (1) account for 4 of the 10 movements; the other 6 are churn.
    result = answer(analytics.job_reallocation, 2, movements=growing + shrinking)
    assert result == {(33, 2022): (2, 3, 1, 2, 6)}


def test_shift_share_decomposes_employment_growth(answer):
    directory = [
        dict(subclasse="0100001", secao="C"),
        dict(subclasse="0200002", secao="G"),
    ]
    links = [link()] * 10 + [link(id_municipio="3300200")] * 10
    links += [link(id_municipio="3300200", cnae_2_subclasse="0200002")] * 20
    rows = [movement()] * 10 + [make_separation(id_municipio=330020, secao="G")] * 2
    # Growth rates are 8/40 nationally, 10/20 for section C, and -2/20 for section G.
    result = answer(
        analytics.shift_share,
        1,
        movements=rows,
        census_links=links,
        industry_directory=directory,
    )
    assert result == {
        (330010,): approx((10, 20, 2, 3, 5)),
        (330020,): approx((30, 28, 6, -3, -5)),
    }


def test_wage_index_tracks_wages_and_ignores_composition_changes(answer):
    def make_hires(month, section, wage, count):
        return [movement(ano_mes=month, secao=section, salario=f"{wage},00")] * count

    rows = make_hires(202201, "C", 1000, 3) + make_hires(202201, "G", 2000, 1)
    rows += (
        make_hires(202202, "C", 1100, 1)
        + make_hires(202202, "G", 2700, 9)
        + make_hires(202202, "A", 9000, 1)
    )
    rows += make_hires(202203, "C", 550, 2) + make_hires(202205, "C", 5000, 1)
    result = answer(analytics.fixed_mix_wage_index, 2, movements=rows)
    # January's four hires would cost 3 * 1100 + 2700 = 6000 in February, instead of 5000.
    expected = [(0, 1, 100), (2, 1.2, 120), (1, 0.5, 60)] + [(0, 1, 60)] * 31
    assert [result[33, month] for month in NATIONAL_RUN.months] == list(
        map(approx, expected)
    )


def test_wage_gaps_overall_and_within_comparable_jobs(answer):
    men = [movement(salario=wage) for wage in ("1000,00", "3000,00")]
    men += [movement(salario="5000,00", ocupacao="2")]
    women = [
        movement(sexo=3, salario="1500,00"),
        movement(sexo=3, salario="900,00", ocupacao="3"),
    ]
    other_state_hires = [movement(sigla_uf=35, raca=2)]
    assert answer(
        analytics.hiring_wage_gaps, 4, movements=men + women + other_state_hires
    ) == {
        (33, 2022, 1, 1): approx((3, 1, 3, 1)),
        (33, 2022, 1, 3): approx((2, 1200 / 3000, 1, 1500 / 2000)),
        (35, 2022, 2, 1): (1, None, 0, None),
    }


def test_seasonal_adjustment_separates_linear_trend_from_march_peak(answer):
    months = list(NATIONAL_RUN.months)
    hires = {
        month: index + 12 * (month % 100 == 3) for index, month in enumerate(months)
    }
    rows = [movement(ano_mes=month) for month in months for _ in range(hires[month])]
    result = answer(analytics.seasonal_adjustment, 3, movements=rows)
    for index, month in enumerate(months):
        # The March peak of 12 raises the 12-month moving average by 1.
        trend = index + 1 if 6 <= index < 28 else None
        seasonal = 11 if month % 100 == 3 else -1
        assert result[330010, *divmod(month, 100)] == approx(
            (hires[month], trend, seasonal, index + 1)
        )


def test_restatement_affects_its_month_and_all_subsequent_stocks(answer):
    late_filing = dict(release_month=202410, feed="fora")
    rows = [
        movement(ano_mes=202408),
        movement(ano_mes=202408, release_month=202410, feed="exc"),
    ]
    rows += [movement(ano_mes=202409, sexo=3, **late_filing), movement(ano_mes=202410)]
    rows += [
        movement(ano_mes=202301, **late_filing),
        make_separation(ano_mes=202301, **late_filing),
    ]
    assert answer(panel_restatement, 6, movements=rows, census_links=[link()] * 5) == {
        (2023, 1, 330010, 7, 1, 1): (1, -1, 5, 5, False),
        (2024, 8, 330010, 7, 1, 1): (-1, 0, 6, 5, False),
        (2024, 9, 330010, 7, 1, 1): (0, 0, 6, 5, False),
        (2024, 9, 330010, 7, 1, 3): (1, 0, 0, 1, True),
    }
