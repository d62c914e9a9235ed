"""Text column functions.

Everything here is a JVM expression except :func:`strip_nfc`, a vectorized
pandas UDF: Spark has no Unicode normalization function, and scraped
Vietnamese text mixes composed and decomposed accents.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode-aware white space (covers no-break spaces).
WS = r"(?U)\s+"
NULL_TOKENS = ("nan", "None", "")


@F.pandas_udf(StringType())
def strip_nfc(s: pd.Series) -> pd.Series:
    """Strip surrounding white space, then compose to Unicode NFC."""
    return s.str.strip().str.normalize("NFC")


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Compose to Unicode NFC without trimming."""
    return s.str.normalize("NFC")


def null_if_token(c: Column) -> Column:
    """Exact 'nan', 'None' and '' become null."""
    return F.when(c.isNull() | c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def clean_text(c: Column) -> Column:
    """Null tokens become null; the rest is stripped and NFC, empty gives null."""
    s = strip_nfc(null_if_token(c))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def collapse_ws(c: Column) -> Column:
    """Runs of Unicode white space become one space; ends trimmed."""
    return F.regexp_replace(F.regexp_replace(c, WS, " "), r"^ | $", "")


def squash_ws(c: Column) -> Column:
    """Remove all Unicode white space."""
    return F.regexp_replace(c, WS, "")


def trim_unicode(c: Column) -> Column:
    """Trim leading and trailing Unicode white space (``trim`` keeps tabs and no-break spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")

