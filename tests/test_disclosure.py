"""Tests for cell suppression: worked examples and inference by an attacker who knows the rule."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import pyarrow as pa
import pytest

from stockflow.plans import queries
from stockflow.plans.disclosure import suppress_small_cells

SMALL_COUNTS = range(1, 5)


def published(spark, municipality_stocks: list[tuple[int, ...]]) -> list[tuple]:
    """Return each municipality's stocks followed by its total, with suppressed values as None."""
    rows = [
        dict(
            id_municipio=municipality_id,
            grau_instrucao=cell,
            raca=None if cell else 1,
            sexo=1,
            estoque=n,
        )
        for municipality_id, stocks in enumerate(municipality_stocks)
        for cell, n in enumerate(stocks)
    ]
    result = suppress_small_cells(spark.createDataFrame(pa.Table.from_pylist(rows)))
    outputs = [()] * len(municipality_stocks)
    for row in result.sort("level", "grau_instrucao").toArrow().to_pylist():
        assert row["withheld"] == (row["estoque"] is None)
        outputs[row["id_municipio"]] += (row["estoque"],)
    return outputs


def test_suppression_matches_worked_examples(spark):
    cases = {
        (4, 4, 50): (None, None, None, 58),
        (3,): (None, None),
        (2, 5, 5): (None, None, None, 12),
        (1, 4, 0, 9): (None, None, 0, 9, 14),
        (3, 6, 7, 40): (None, None, 7, 40, 56),
        (4, 6): (None, None, None),
        (5, 6, 0): (5, 6, 0, 11),
        (-6, 8): (-6, 8, None),
    }
    assert published(spark, list(cases)) == list(cases.values())


def test_small_cells_cannot_be_inferred_by_enumerating_inputs(spark):
    stocks = (-2, 0, *range(1, 9), 50)
    tables = [
        table
        for num_cells in range(1, 5)
        for table in product(stocks, repeat=num_cells)
    ]
    tables_by_output = defaultdict(list)
    for table, output in zip(tables, published(spark, tables)):
        tables_by_output[output].append(table)
    for candidates in tables_by_output.values():
        for values in zip(*candidates):
            assert max(values) - min(values) >= 3 or not any(
                abs(n) in SMALL_COUNTS for n in values
            )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_totals_do_not_disclose_suppressed_cells(request, spark, tables):
    cells, totals = defaultdict(list), {}
    for row in queries.protected_stock_table(
        spark, request.getfixturevalue(tables)
    ).collect():
        assert row.withheld or abs(row.estoque) not in SMALL_COUNTS
        if row.level == "cell":
            cells[row.id_municipio].append(row.estoque)
        elif not row.withheld:
            totals[row.id_municipio] = row.estoque
    assert len(totals) > len(cells) / 2
    for municipality_id, total in totals.items():
        if num_suppressed := cells[municipality_id].count(None):
            suppressed_sum, num_others = (
                total - sum(filter(None, cells[municipality_id])),
                num_suppressed - 1,
            )
            # The other suppressed cells can take any nonzero value.
            feasible = [
                n
                for n in SMALL_COUNTS
                if num_others > 1 or num_others == 1 and n != suppressed_sum
            ]
            assert len(feasible) >= 3
