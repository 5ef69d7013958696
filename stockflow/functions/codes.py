"""Mappings from census codes to movement feed codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.text import to_integer

# Census code to feed code. Sex: male, female, no answer.
SEX_CODES = {"1": 1, "2": 3, "-1": 9}
# Race: indigenous, white, black, Asian, brown, unknown, no answer.
RACE_CODES = {"1": 5, "2": 1, "4": 2, "6": 4, "8": 3, "9": 9, "-1": 6}
# Education codes are the same in both sources, except for "no answer".
EDUCATION_LEVELS = range(1, 12)
NO_ANSWER, UNKNOWN_EDUCATION = -1, 99


def _map_codes(name: str, mapping: Mapping[str, int]) -> Column:
    cases = " ".join(
        f"WHEN '{source}' THEN {target}" for source, target in mapping.items()
    )
    return F.expr(f"CASE {name} {cases} END")


def municipality_code(name: str) -> Column:
    """Drop the check digit of the census's seven-digit municipality code."""
    code = F.substring(name, 1, 6)
    # Fast path: six characters that cast to 100000 or more must all be digits, so skip the regex.
    parsed = F.when(code.between("100000", "999999"), code.try_cast("int"))
    return F.when(parsed >= 100000, parsed).otherwise(to_integer(code)).cast("bigint")


def education_code(name: str) -> Column:
    """Map a census education code to the feed code. Non-integer values become null."""
    fast_path = F.when(
        F.col(name).isin(*map(str, EDUCATION_LEVELS)), F.col(name).cast("int")
    )
    parsed = to_integer(name)
    return fast_path.when(parsed == NO_ANSWER, UNKNOWN_EDUCATION).otherwise(parsed)


def race_code(name: str) -> Column:
    """Map a census race code to the feed code. Unmapped values become null."""
    return _map_codes(name, RACE_CODES)


def sex_code(name: str) -> Column:
    """Map a census sex code to the feed code. Unmapped values become null."""
    return _map_codes(name, SEX_CODES)


# Census column -> (target cell column, recoding function).
CENSUS_RECODING = {
    "id_municipio": ("id_municipio", municipality_code),
    "grau_instrucao_apos_2005": ("grau_instrucao", education_code),
    "raca_cor": ("raca", race_code),
    "sexo": ("sexo", sex_code),
}


def state_of(municipality: str = "id_municipio") -> Column:
    """Extract the state prefix of a municipality code: floor(code / 10000)."""
    return F.expr(f"{municipality} DIV 10000 - int({municipality} % 10000 < 0)")
