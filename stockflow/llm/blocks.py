"""Arrow UDF helpers that apply Python functions to size-limited blocks of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

BLOCK_BYTES = 2 << 20


def split_into_blocks(sizes: Iterable[int], capacity: int) -> Iterator[slice]:
    """Yield consecutive slices that fit within `capacity`. An oversized item gets its own slice."""
    start = end = block_size = 0
    for size in sizes:
        if block_size + size > capacity and end > start:
            yield slice(start, end)
            start, block_size = end, 0
        block_size += size
        end += 1
    if end > start:
        yield slice(start, end)


def map_blocks(
    func: Callable[..., Any],
    return_type: str,
    *extra_cols: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Compute a column from `text`, one block of rows at a time.

    `func` receives the block's texts as a list of UTF-8 bytes (empty for nulls) and an Arrow array
    for each of `extra_cols`. It returns one value of the DDL type `return_type` per text. Its
    memory usage therefore scales with `block_bytes` or the longest text, whichever is larger.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_arrays = batch.flatten()
            for block in split_into_blocks(
                pc.binary_length(texts).to_pylist(), block_bytes
            ):
                values = func(
                    texts[block].to_pylist(), *(array[block] for array in extra_arrays)
                )
                yield pa.array(values, arrow_type)
            # Workers are reused across tasks, and allocators would otherwise retain peak memory.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()

    utf8 = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    # Mark the UDF nondeterministic so Spark does not inline it into later filters and projections.
    return F.arrow_udf(process_batches, data_type).asNondeterministic()(
        F.struct(utf8, *extra_cols)
    )


def map_texts(func: Callable[[bytes], Any], return_type: str) -> Column:
    """Like `map_blocks`, but call `func` once per text."""
    return map_blocks(lambda texts: [func(text) for text in texts], return_type)


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct_col: Column, schema: str) -> DataFrame:
    """Add the struct fields listed in the DDL string `schema` as top-level columns."""
    temp_col = unique_column_name(df)
    field_cols = {
        name: F.col(temp_col)[name] for name in StructType.fromDDL(schema).names
    }
    return df.withColumn(temp_col, struct_col).withColumns(field_cols).drop(temp_col)
