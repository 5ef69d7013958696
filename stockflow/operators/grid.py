"""The Cartesian product (grid) of the distinct values in a set of key columns.

Each key's values are indexed, which gives every combination a mixed-radix position. Positions
present in the data are set in a distributed bitmap, and the unset positions are decoded back into
key values. The full grid is therefore never joined to the data or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from stockflow.functions.columns import quotient
from stockflow.operators.joins import join_null_safe
from stockflow.workspace import materialize

# Inline up to this many values across all axes as literals; above that, join lookup tables.
MAX_INLINE_VALUES = 10_000

_WORD_BITS = 64
_POSITIONS_PER_TASK = 8_000_000


def _index_column_name(key: str) -> str:
    return f"_index_{key}"


def _flag_column_name(key: str) -> str:
    return f"_has_{key}"


class Axis:
    """A lookup table of one key's distinct values, including null, with zero-based indices."""

    def __init__(self, key: str, table: DataFrame, size: int) -> None:
        self.key = key
        self.table = table.toDF(_index_column_name(key), key)
        self.size = size

    def with_index(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the index of each row's key value."""
        return join_null_safe(df, self.table, [self.key], how)

    def with_flag(self, df: DataFrame) -> DataFrame:
        """Add a flag indicating whether each row's key value is on the axis."""
        indexed = self.with_index(df, "left")
        return indexed.withColumn(
            _flag_column_name(self.key), F.isnotnull(_index_column_name(self.key))
        )

    def with_value(self, df: DataFrame) -> DataFrame:
        """Add the key value for each row's index."""
        return df.join(self.table, _index_column_name(self.key), "left")


class InlineAxis(Axis):
    """A low-cardinality axis whose values are inlined in the query plan to avoid joins."""

    def __init__(
        self, spark: SparkSession, field: StructField, values: Sequence
    ) -> None:
        literals = [F.lit(value) for value in sorted(set(values) - {None})]
        has_null = len(literals) < len(values)
        key = F.col(field.name)
        self.has_value = F.when(key.isNull(), has_null).otherwise(key.isin(literals))
        self.array = F.array(literals + [F.lit(None)] * has_null).cast(
            ArrayType(field.dataType)
        )
        table = spark.range(1, numPartitions=1).select(F.posexplode(self.array))
        super().__init__(field.name, F.broadcast(table), len(values))

    def with_flag(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_flag_column_name(self.key), self.has_value)

    def with_value(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.key, F.get(self.array, F.expr(f"int({_index_column_name(self.key)})"))
        )


@dataclass(frozen=True)
class Grid:
    """The Cartesian product of a set of axes."""

    axes: Mapping[str, Axis]

    @classmethod
    def observed_in(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        max_inline_values: int = MAX_INLINE_VALUES,
    ) -> Grid:
        """Build a grid from the distinct values of all keys, computed in one pass."""
        axis_name = F.coalesce(
            *(F.expr(f"if(grouping({key}) = 0, '{key}', NULL)") for key in keys)
        )
        values = df.groupingSets([[key] for key in keys], *keys).agg(
            axis_name.alias("_axis")
        )
        collected = values.take(max_inline_values + 1)
        if len(collected) <= max_inline_values:
            spark, schema = df.sparkSession, df.schema
            values_by_key = {
                key: [row[key] for row in collected if row["_axis"] == key]
                for key in keys
            }
            return cls(
                {
                    key: InlineAxis(spark, schema[key], values_by_key[key])
                    for key in keys
                }
            )
        index = F.row_number().over(Window.partitionBy("_axis").orderBy(*keys)) - 1
        indexed = materialize(values.withColumn("_number", index), "grid-axes")
        sizes = dict(indexed.groupBy("_axis").count().collect())
        tables = {
            key: indexed.filter(F.col("_axis") == key).select("_number", key)
            for key in keys
        }
        return cls({key: Axis(key, tables[key], sizes[key]) for key in keys})

    @property
    def size(self) -> int:
        """The number of combinations."""
        return math.prod(axis.size for axis in self.axes.values())

    def over(self, keys: Sequence[str]) -> Grid:
        """Return the subgrid for the given keys."""
        return Grid({key: self.axes[key] for key in keys})

    def with_stray_key(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column naming the first key whose value is not in the grid; null if all match."""
        unmatched_key = F.coalesce(
            *(F.when(~F.col(_flag_column_name(key)), key) for key in self.axes)
        )
        return self._flagged(df).select(*df.columns, unmatched_key.alias(output_col))

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose key values are all in the grid."""
        return (
            self._flagged(df)
            .filter(" AND ".join(map(_flag_column_name, self.axes)))
            .select(*df.columns)
        )

    def absent_from(self, df: DataFrame) -> DataFrame:
        """Return the key combinations that are missing from `df`."""
        if self.size >= 2**63:
            raise ValueError(f"a grid of {self.size} combinations cannot be completed")
        if self.size == 0:
            return df.select(*self.axes).limit(0)
        strides, stride = {}, 1
        for key, axis in self.axes.items():
            strides[key], stride = stride, stride * axis.size
            df = axis.with_index(df)

        position = F.expr(
            " + ".join(
                f"{_index_column_name(key)} * {strides[key]}L" for key in self.axes
            )
        )
        missing = self._unmarked_positions(df, position).selectExpr(
            *(
                f"position DIV {strides[key]} % {axis.size} AS {_index_column_name(key)}"
                for key, axis in self.axes.items()
            )
        )
        for axis in self.axes.values():
            missing = axis.with_value(missing)
        return missing.select(*self.axes)

    def _flagged(self, df: DataFrame) -> DataFrame:
        for axis in self.axes.values():
            df = axis.with_flag(df)
        return df

    def _unmarked_positions(self, df: DataFrame, position: Column) -> DataFrame:
        spark = df.sparkSession
        num_partitions = max(
            spark.sparkContext.defaultParallelism, self.size // _POSITIONS_PER_TASK
        )
        bit = (position % _WORD_BITS).cast("int")
        set_bits = df.select(
            quotient(position, _WORD_BITS).alias("word"),
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("bits"),
        )
        empty_bitmap = spark.range(
            0, self.size // _WORD_BITS + 1, numPartitions=num_partitions
        ).select(F.col("id").alias("word"), F.lit(0).alias("bits"))
        return (
            set_bits.unionByName(empty_bitmap)
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
            # Set the partition count explicitly: the bitmap is small but explodes to 64x the rows.
            .repartition(num_partitions, quotient("word", _WORD_BITS))
            .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))))
            .filter(F.getbit("bits", "bit") == 0)
            .select((F.col("word") * _WORD_BITS + F.col("bit")).alias("position"))
            .filter(F.col("position") < self.size)
        )


def with_zero_rows(
    df: DataFrame, missing: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Append the missing key combinations and fill all null measures with 0."""
    return df.unionByName(missing, allowMissingColumns=True).fillna(
        0, subset=list(measures)
    )


def complete_grid(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add a row for every missing combination of the observed key values.

    Null counts as a key value and duplicate keys are preserved. Measures are 0 in the new rows and
    wherever they were null; all other columns are null in the new rows.
    """
    df = materialize(df, "grid-rows")
    return with_zero_rows(df, Grid.observed_in(df, keys).absent_from(df), measures)
