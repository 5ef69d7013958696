"""Employment at the census date, recoded to match the movement feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.codes import CENSUS_RECODING
from stockflow.schema import CELL_KEY

ACTIVE = "1"
ENDED = "0"


def filter_links_by_state(links: DataFrame, state: str | None) -> DataFrame:
    """Filter employment links to one state, or return all links if `state` is None."""
    return links.filter(F.col("sigla_uf") == state) if state else links


def active_links(links: DataFrame, year: int, state: str | None = None) -> DataFrame:
    """Return the links active on 31 December of `year`, optionally filtered by state."""
    is_active = (F.col("ano") == year) & (F.col("vinculo_ativo_3112") == ACTIVE)
    return filter_links_by_state(links, state).filter(is_active)


def recode_active_links(
    links: DataFrame, year: int, state: str | None = None
) -> DataFrame:
    """Return active links with their cell key mapped to feed codes and a stock (`estoque`) of 1.

    Unmapped codes become null, so no links are dropped.
    """
    recoded_cols = {
        target: recode(source) for source, (target, recode) in CENSUS_RECODING.items()
    }
    return active_links(links, year, state).withColumns(
        {**recoded_cols, "estoque": F.lit(1)}
    )


def census_baseline(links: DataFrame, year: int, state: str | None = None) -> DataFrame:
    """Compute the opening employment stock per cell."""
    return (
        recode_active_links(links, year, state)
        .groupBy("ano", *CELL_KEY)
        .agg(F.count("*").alias("estoque"))
    )
