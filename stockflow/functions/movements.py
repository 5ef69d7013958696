"""Column expressions for classifying movements and identifying their release."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.schema import CANCELLED, FEEDS, HIRE, ON_TIME, SEPARATION


def movement_label() -> Column:
    """Label a sign of 1 as a hire and any other as a separation. A null sign gives a null label."""
    return F.expr(
        f"CASE WHEN saldo_movimentacao = 1 THEN '{HIRE}' "
        f"WHEN saldo_movimentacao <> 1 THEN '{SEPARATION}' END"
    )


def feed_weight() -> Column:
    """Return 1 for a filing and -1 for a cancellation, which carries the original filing's sign."""
    return F.expr(f"if(feed = '{CANCELLED}', -1L, 1L)")


def is_filed_hire() -> Column:
    """Match hires filed on time or late, including those that were later cancelled."""
    return (F.col("feed") != CANCELLED) & (F.col("saldo_movimentacao") == 1)


def is_on_time_hire() -> Column:
    """Match hires in the on-time feed."""
    return (F.col("feed") == ON_TIME) & (F.col("saldo_movimentacao") == 1)


def has_counted_education(excluded_codes: Sequence[int]) -> Column:
    """Match rows whose education code is neither null nor excluded."""
    education = F.col("grau_instrucao")
    return education.isNotNull() & ~education.isin(list(excluded_codes))


def release_label() -> Column:
    """Build a row's release label, such as 'fora-202402'."""
    return F.concat_ws("-", "feed", "release_month")


def is_release(labels: Collection[str]) -> Column:
    """Match rows from the given releases, using a predicate that supports file pruning."""
    predicate = F.lit(False)
    for feed in FEEDS:
        months = [int(label[-6:]) for label in labels if label.startswith(f"{feed}-")]
        predicate |= (F.col("feed") == feed) & F.col("release_month").isin(months)
    return predicate
