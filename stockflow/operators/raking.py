"""Iterative proportional fitting."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.workspace import materialize

# Raking a block of this many cells in one task takes about 100 MB and one second.
MAX_IN_MEMORY_CELLS = 1_000_000

Margins = Sequence[Sequence[str]]


def _group_indices(block: pa.Table, margin: Sequence[str]) -> np.ndarray:
    indices = np.zeros(block.num_rows, dtype=np.int64)
    for name in margin:
        codes = (
            block[name]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices
        )
        indices = np.unique(
            indices * block.num_rows + codes.to_numpy(), return_inverse=True
        )[1]
    return indices


def _rake_by_block(
    cells: DataFrame,
    value: str,
    result: str,
    block: Sequence[str],
    margins: Margins,
    sweeps: int,
) -> DataFrame:
    def rake_block(table: pa.Table) -> pa.Table:
        group_indices = [_group_indices(table, margin) for margin in margins]
        targets = [
            np.bincount(idx, table[value].to_numpy()).clip(min=0)
            for idx in group_indices
        ]
        raked = table[result].to_numpy()
        for idx, target in list(zip(group_indices, targets)) * sweeps:
            current_totals = np.bincount(idx, raked)
            raked = target[idx] * (
                raked / np.where(current_totals > 0, current_totals, 1)[idx]
            )
        return table.drop_columns(result).append_column(result, pa.array(raked))

    return cells.groupBy(*block).applyInArrow(rake_block, cells.schema)


def _rake_by_shuffles(
    cells: DataFrame,
    value: str,
    result: str,
    block: Sequence[str],
    margins: Margins,
    sweeps: int,
) -> DataFrame:
    for _ in range(sweeps):
        for margin in margins:
            window = Window.partitionBy(*block, *margin)
            share = F.coalesce(
                F.try_divide(result, F.sum(result).over(window)), F.lit(0.0)
            )
            cells = cells.withColumn(
                result, F.greatest(F.sum(value).over(window), F.lit(0)) * share
            )
        cells = materialize(cells, "raked")
    return cells


def rake_to_non_negative(
    cells: DataFrame,
    value: str,
    result: str,
    block: Sequence[str],
    margins: Margins,
    sweeps: int,
    max_in_memory_cells: int = MAX_IN_MEMORY_CELLS,
) -> DataFrame:
    """Add a non-negative `result` column that approximates the marginal totals of `value`.

    Negative values are clipped to 0. Each sweep then scales the groups of each margin in turn to
    their original total, or to 0 if that is negative; a group that sums to 0 stays at 0.

    Groups never span a `block`, so blocks are independent. If all blocks fit in memory, each is
    raked in one task after a single shuffle. Otherwise every scaling step requires a shuffle.
    """
    initial_value = F.greatest(F.col(value), F.lit(0)).cast("double")
    cells = materialize(cells.withColumn(result, initial_value), "cells")
    fits_in_memory = (
        cells.groupBy(*block)
        .count()
        .filter(F.col("count") > max_in_memory_cells)
        .isEmpty()
    )
    rake = _rake_by_block if fits_in_memory else _rake_by_shuffles
    return rake(cells, value, result, block, margins, sweeps)
