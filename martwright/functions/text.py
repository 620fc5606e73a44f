"""Normalize and tokenize names for comparison.

Spark SQL has no Unicode normalization, so that step runs in vectorized pandas UDFs.
"""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, carriage return and no-break space.
_WHITESPACE_PATTERN = r"[ \t\n\r\x{a0}]+"
_ACCENTS_AND_APOSTROPHES = r"[\p{InCombiningDiacriticalMarks}'\x{2019}]"


def normalize_name(column: str) -> Column:
    """Normalize a name to lowercase NFC, then collapse and trim whitespace."""

    @F.pandas_udf("string")
    def compose_and_lower(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return F.trim(F.regexp_replace(compose_and_lower(column), _WHITESPACE_PATTERN, " "))


def tokenize_name(column: str) -> Column:
    """Split a name into case-folded words, removing accents and punctuation."""

    @F.pandas_udf("string")
    def decompose_and_casefold(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKD").str.casefold()

    normalized = F.regexp_replace(
        decompose_and_casefold(column), _ACCENTS_AND_APOSTROPHES, ""
    )
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
