"""Stock panel tests: a hand-computed example and property-based checks on random filings."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from stockflow.config import Run
from stockflow.plans import flows, literal, panel
from stockflow.plans.report import ReconciliationMode, build_panel
from stockflow.schema import CELL_KEY
from stockflow.sources.tables import Tables
from tests.comparison import bag
from tests.tables import create_df, link, movement

RUN = Run(date(2024, 12, 15), "RJ", lag=2, last_month=202204)

# There is no release for March. January is revised by two late and two cancellation releases.
MOVEMENTS = [
    movement(salario="1.500,00"),
    movement(salario="2000,50"),
    movement(saldo_movimentacao=-1, salario="1200,00"),
    movement(saldo_movimentacao=-1, salario=None),
    movement(sigla_uf=35, id_municipio=350010),
    movement(grau_instrucao=80),
    movement(ano_mes=202202, id_municipio=330020, saldo_movimentacao=-1),
    movement(ano_mes=202204),
    movement(feed="fora", release_month=202202, salario="1000,00"),
    movement(feed="fora", release_month=202204, salario="1100,00"),
    movement(feed="fora", release_month=202204, ano_mes=202203, saldo_movimentacao=-1),
    movement(feed="fora", release_month=202204, ano_mes=202112),
    movement(feed="exc", release_month=202202, salario="1500,00"),
    movement(feed="exc", release_month=202204, salario="1000,00"),
    movement(
        feed="exc", release_month=202204, saldo_movimentacao=-1, salario="1200,00"
    ),
]
LINKS = [
    *[link()] * 3,
    link(id_municipio="3300308", sexo="2", raca_cor="1", grau_instrucao_apos_2005="-1"),
    link(vinculo_ativo_3112="0"),
    link(sigla_uf="SP", id_municipio="3500105"),
    link(ano=2020),
]
REVISED = (330010, 7, 1, 1)
FLOWS_ONLY = (330020, 7, 1, 1)
CENSUS_ONLY = (330030, 99, 5, 3)
# For each cell and month: hires, separations, balance, stock and stock lagged by two periods.
EXPECTED = {
    ReconciliationMode.CORRECTED: {
        REVISED: {
            202112: (0, 0, 3, 3, None),
            202201: (2, -1, 1, 4, None),
            202202: (0, 0, 0, 4, 3),
            202203: (0, -1, -1, 3, 4),
            202204: (1, 0, 1, 4, 4),
        },
        FLOWS_ONLY: {
            202112: (0, 0, 0, 0, None),
            202201: (0, 0, 0, 0, None),
            202202: (0, -1, -1, -1, 0),
            202203: (0, 0, 0, -1, 0),
            202204: (0, 0, 0, -1, -1),
        },
        CENSUS_ONLY: {
            202112: (0, 0, 1, 1, None),
            202201: (0, 0, 0, 1, None),
            202202: (0, 0, 0, 1, 1),
            202203: (0, 0, 0, 1, 1),
            202204: (0, 0, 0, 1, 1),
        },
    },
    ReconciliationMode.LITERAL: {
        REVISED: {
            202112: (0, 0, 3, 3, None),
            202201: (8, -1, 7, 10, None),
            202202: (0, 0, 0, 10, 3),
            202204: (1, 0, 1, 11, 10),
        },
        FLOWS_ONLY: {
            202201: (0, 0, 0, 0, None),
            202202: (0, -1, -1, -1, None),
            202204: (0, 0, 0, -1, 0),
        },
        CENSUS_ONLY: {202112: (0, 0, 1, 1, None)},
    },
}

filings = st.builds(
    movement,
    feed=st.sampled_from(["mov", "fora", "exc"]),
    release_month=st.sampled_from(list(RUN.months)),
    ano_mes=st.sampled_from(list(RUN.months)),
    id_municipio=st.sampled_from([330010, 330020, None]),
    raca=st.sampled_from([1, None]),
    saldo_movimentacao=st.sampled_from([1, -1, 2, None]),
)
few_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture(scope="module")
def movements(spark):
    return create_df(spark, "movements", MOVEMENTS)


@pytest.fixture(scope="module")
def links(spark):
    return create_df(spark, "census_links", LINKS)


@pytest.mark.parametrize("mode", ReconciliationMode)
def test_panel_matches_worked_example(movements, links, mode):
    panel_df = build_panel(movements, links, RUN, mode)
    assert panel_df.columns[-1] == "estoque_lag_2"
    assert bag(panel_df) == Counter(
        (*divmod(month, 100), *cell, *measures)
        for cell, series in EXPECTED[mode].items()
        for month, measures in series.items()
    )


def test_literal_mode_also_overcounts_wages(movements):
    def sum_january_wages(reconciled_df):
        hires_filter = (
            "ano_mes = 202201 AND grau_instrucao = 7 AND movimentacao = 'Admitido'"
        )
        return str(
            sum(row.salario for row in reconciled_df.filter(hires_filter).collect())
        )

    assert sum_january_wages(flows.reconcile_feeds(movements, RUN)) == "3100.50"
    assert (
        sum_january_wages(literal.reconcile_feeds(flows.run_totals(movements, RUN)))
        == "13202.00"
    )


def test_cell_lookup_uses_full_history(movements, links):
    actual = panel.cell_lookup(movements, links, RUN, 202203, REVISED).collect()
    assert actual == [(2022, 3, *REVISED, 0, -1, -1, 3, 4)]
    assert panel.cell_lookup(
        movements, links, RUN, 202203, (330010, 7, None, 1)
    ).isEmpty()


def test_reads_source_tables_from_catalog(spark, movements, links):
    movements.write.saveAsTable("default.movements")
    links.write.saveAsTable("default.census_links")
    tables = Tables(spark, "catalog:default")
    catalog_panel_df = panel.stock_panel(tables.movements, tables.census_links, RUN)
    assert bag(catalog_panel_df) == bag(panel.stock_panel(movements, links, RUN))


@few_examples
@given(rows=st.lists(filings, min_size=10, max_size=40))
def test_closing_stock_equals_census_plus_net_flows(spark, links, rows):
    expected = Counter({REVISED: 3, CENSUS_ONLY: 1})
    for row in rows:
        net_flow = (row["saldo_movimentacao"] or 0) * (
            -1 if row["feed"] == "exc" else 1
        )
        expected[tuple(row[name] for name in CELL_KEY)] += net_flow
    closing_df = panel.stock_panel(
        create_df(spark, "movements", rows), links, RUN
    ).filter("mes = 4")
    assert {row[2:6]: row.estoque for row in closing_df.collect()} == dict(expected)


@few_examples
@given(rows=st.lists(filings, min_size=10, max_size=40))
def test_panel_is_invariant_to_release_month_and_pre_aggregation(spark, links, rows):
    late_rows = [
        row | {"release_month": 202204, "feed": row["feed"].replace("mov", "fora")}
        for row in rows
    ]
    totals_df = flows.release_totals(
        create_df(spark, "movements", late_rows).repartition(3)
    )
    expected_df = panel.stock_panel(create_df(spark, "movements", rows), links, RUN)
    assert bag(panel.stock_panel(totals_df, links, RUN)) == bag(expected_df)
