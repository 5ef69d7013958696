"""Lookup tables built from the census dictionary and the industry directory.

Both sources contain duplicate and conflicting rows. Lookups intended for joins are deduplicated
to one row per join key to prevent fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.text import repair_encoding

# Census source columns for sex, race and education.
DEMOGRAPHIC_COLUMNS = ("sexo", "raca_cor", "grau_instrucao_apos_2005")


def dictionary_entries(
    dictionary: DataFrame, columns: Sequence[str] = DEMOGRAPHIC_COLUMNS
) -> DataFrame:
    """Return the raw dictionary rows for the given census columns."""
    return dictionary.filter(F.col("nome_coluna").isin(list(columns)))


def industry_sections(directory: DataFrame) -> DataFrame:
    """Deduplicate section descriptions, then repair encoding, which may reintroduce duplicates."""
    return (
        directory.select("secao", "descricao_secao")
        .distinct()
        .withColumn("descricao_secao", repair_encoding("descricao_secao"))
    )


def code_labels(
    dictionary: DataFrame, census_column: str, label_column: str
) -> DataFrame:
    """Return one label per code of a census column, choosing the first in code point order."""
    return (
        dictionary_entries(dictionary, [census_column])
        .groupBy(F.col("chave").alias(census_column))
        .agg(F.min("valor").alias(label_column))
    )


def section_descriptions(directory: DataFrame) -> DataFrame:
    """Return each section's most frequent repaired description, breaking ties by sort order."""
    return (
        directory.filter(F.col("descricao_secao").isNotNull())
        .groupBy("secao", repair_encoding("descricao_secao").alias("text"))
        .count()
        .groupBy("secao")
        .agg(
            F.min_by("text", F.struct(-F.col("count"), "text")).alias("descricao_secao")
        )
    )


def with_section(links: DataFrame, directory: DataFrame) -> DataFrame:
    """Left-join `secao` on `cnae_2_subclasse`, using the minimum if a subclass has several."""
    sections = directory.groupBy(F.col("subclasse").alias("cnae_2_subclasse")).agg(
        F.min("secao").alias("secao")
    )
    return links.join(sections, "cnae_2_subclasse", "left")
