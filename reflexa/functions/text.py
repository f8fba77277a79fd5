"""Text normalisation and tokenisation as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters or digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Unicode white space (Java's \s with UNICODE_CHARACTER_CLASS).
UNICODE_SPACE = r"(?U)\s+"


def tokens(text: Column) -> Column:
    """Distinct lower-cased letter-or-digit tokens of a text (NULL stays NULL)."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0))


def normalize_space(text: Column) -> Column:
    """Lower-case, trim and collapse runs of Unicode white space to one space."""
    collapsed = F.regexp_replace(F.lower(text), UNICODE_SPACE, " ")
    return F.regexp_replace(collapsed, "^ | $", "")
