"""File processing on executors, with one input row per file."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 512


def expand_rows(
    df: DataFrame,
    func: Callable[..., Iterable[Mapping[str, Any]]],
    arg_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    added_ddl: str,
) -> DataFrame:
    """Call `func` with each row's `arg_cols` and emit one row per mapping it yields.

    Output rows contain the input row's `passthrough_cols` plus the columns in the DDL schema
    `added_ddl`, which are null when missing from a mapping. Output is streamed in small batches, so
    one input row may yield far more data than fits in memory.
    """
    added_fields = StructType.fromDDL(added_ddl)
    added_schema = to_arrow_schema(added_fields)

    def build_batch(
        source: pa.RecordBatch, row_indices: list[int], rows: list
    ) -> pa.RecordBatch:
        passthrough = source.select(passthrough_cols).take(row_indices)
        added = pa.RecordBatch.from_pylist(rows, schema=added_schema)
        names = [*passthrough.schema.names, *added.schema.names]
        return pa.RecordBatch.from_arrays(
            [*passthrough.columns, *added.columns], names=names
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, rows = [], []
            for row_index, values in enumerate(
                zip(*(batch[name] for name in arg_cols))
            ):
                for row in func(*(value.as_py() for value in values)):
                    row_indices.append(row_index)
                    rows.append(row)
                    if len(rows) == _ROWS_PER_BATCH:
                        yield build_batch(batch, row_indices, rows)
                        row_indices, rows = [], []
            if rows:
                yield build_batch(batch, row_indices, rows)

    projected = df.select(*dict.fromkeys([*passthrough_cols, *arg_cols]))
    schema = StructType(
        [*(projected.schema[name] for name in passthrough_cols), *added_fields]
    )
    return projected.mapInArrow(expand_batches, schema)
