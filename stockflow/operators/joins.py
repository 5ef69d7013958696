"""Null-safe joins and size-bounded broadcasts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With a few fixed-width columns, this many rows make a hash table of about 200 MB.
BROADCAST_ROWS = 4_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality, keeping the left side's keys."""
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how!r} join would need the right side's keys")
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if its row count, `rows`, is at most `BROADCAST_ROWS`."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def bloom_prefilter(
    rows: DataFrame,
    key: Column,
    lookup_keys: DataFrame,
    num_words: int = BROADCAST_ROWS,
) -> DataFrame:
    """Drop most rows whose 64-bit hash `key` is not in `lookup_keys`, without shuffling `rows`.

    Broadcasts a Bloom filter of at most `num_words` longs, regardless of the number of keys. At ten
    keys per word the false positive rate is about 1/16, so an exact match must follow.
    """

    def get_word_index(key_hash: Column) -> Column:
        return F.pmod(F.shiftright(key_hash, 18), F.lit(num_words))

    def get_bitmask(key_hash: Column) -> Column:
        positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        masks = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in positions
        )
        return reduce(lambda left, right: left.bitwiseOR(right), masks)

    hashes = lookup_keys.toDF("_key")
    lookup_key = F.col("_key")
    bloom = hashes.groupBy(get_word_index(lookup_key).alias("_word")).agg(
        F.bit_or(get_bitmask(lookup_key)).alias("_bits")
    )
    might_contain = (get_word_index(key) == F.col("_word")) & (
        get_bitmask(key).bitwiseAND(F.col("_bits")) == get_bitmask(key)
    )
    return rows.join(F.broadcast(bloom), might_contain, "semi")


def grand_total(df: DataFrame, measure: str) -> Column:
    """Return the sum of a column over the whole DataFrame, as an expression usable on every row.

    Uses a scalar subquery to avoid shuffling the rows; an unpartitioned window would move them all
    to a single partition.
    """
    return df.agg(F.sum(measure)).scalar()
