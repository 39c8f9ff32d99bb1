"""Text helpers for company name normalization, location parsing and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a single legal suffix at the end of a company name, preceded by whitespace.
LEGAL_SUFFIX = r"\s+(inc|ltd|llc|corp|corporation)\.?$"

# Word characters for use inside a regex character class: Unicode letters and decimal digits.
WORD_CHARACTERS = r"\p{L}\p{Nd}"


def to_sql_literal(value: str) -> str:
    """Escape and quote `value` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def normalize_company_name(name: Column | str) -> Column:
    """Lowercase a company name and strip its legal suffix, so that variants of the same name match."""
    return F.trim(F.regexp_replace(F.lower(name), LEGAL_SUFFIX, ""))


def extract_city(location: Column | str) -> Column:
    """Extract the text before the first comma of a 'city, province' location."""
    return F.trim(F.substring_index(location, ",", 1))


def mentions_remote(*columns: Column | str) -> Column:
    """Check whether any of the columns contains 'remote' (case-insensitive). Never returns null."""
    return F.lower(F.concat_ws(" ", *columns)).contains("remote")


def extract_words(text: Column | str) -> Column:
    """Extract the alphanumeric tokens from `text`, preserving their order."""
    return F.regexp_extract_all(text, F.lit(f"[{WORD_CHARACTERS}]+"), 0)
