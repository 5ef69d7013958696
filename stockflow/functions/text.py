"""Column expressions for parsing integers and delimited fields and fixing encoding errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.columns import ColumnOrName, to_column

# The word "Água" as misencoded in the industry directory, and its correct form.
MISENCODED_WORD = "\ufffd\ufffdgua"
REPAIRED_WORD = "Água"

_INTEGER_PATTERN = r" *[+-]?[0-9]{1,9} *"
# A quoted or plain field and its delimiter. Possessive quantifiers avoid stack overflow on long text.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^;]*+);'


def to_integer(text: ColumnOrName) -> Column:
    """Parse an optional sign and up to nine digits, ignoring surrounding spaces; otherwise null."""
    text = to_column(text)
    return F.when(text.rlike(rf"^{_INTEGER_PATTERN}\z"), text.try_cast("int"))


def field_to_integer(field: ColumnOrName) -> Column:
    """Parse a quoted or unquoted field using the same rules as `to_integer`."""
    field = to_column(field)
    is_quoted_int = field.rlike(rf'^"{_INTEGER_PATTERN}"\z')
    return to_integer(field).when(
        is_quoted_int, F.btrim(field, F.lit('"')).try_cast("int")
    )


def split_fields(line: ColumnOrName) -> Column:
    """Split a line on semicolons outside double quotes, preserving the quotes."""
    line = to_column(line)
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(";")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ";"))


def unquote(field: ColumnOrName) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    field = to_column(field)
    inner = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def repair_encoding(text: ColumnOrName) -> Column:
    """Fix the one word known to be misencoded in the industry directory."""
    return F.replace(to_column(text), F.lit(MISENCODED_WORD), F.lit(REPAIRED_WORD))
