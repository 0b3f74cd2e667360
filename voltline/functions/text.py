"""Text helpers: Unicode case folding, white-space normalisation, word tokens.

Spark's ``lower`` is not full Unicode case folding (e.g. 'ß' stays 'ß'), so
folding runs as an Arrow-batched pandas UDF over a string column; tokenising
stays JVM-side with a Unicode-aware split.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Runs of Unicode letters and decimal digits form a token; anything else separates.
TOKEN_SEPARATOR = r"[^\p{L}\p{Nd}]+"
# JSON / Unicode white space used when trimming register titles.
EDGE_SPACE = r"^\s+|\s+$"


@F.pandas_udf(StringType())
def casefold(s: pd.Series) -> pd.Series:
    """Full Unicode case folding (str.casefold), null-preserving."""
    return s.map(lambda v: v.casefold() if isinstance(v, str) else None)


def fold_tokens(df, col: str, out: str):
    """Case-fold a token column: ASCII tokens with Spark's ``lower`` (identical to
    full folding for ASCII), the rest with the pandas UDF, so Python only sees
    the non-ASCII minority."""
    ascii_only = F.col(col).rlike(r"^[\x00-\x7F]*$")
    plain = df.where(ascii_only).withColumn(out, F.lower(F.col(col)))
    other = df.where(~ascii_only).withColumn(out, casefold(F.col(col)))
    return plain.unionByName(other)


def strip_space(c) -> Column:
    """Remove leading and trailing white space (any Unicode space, not just ' ')."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def collapse_space(c) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(strip_space(col), r"(?U)\s+", " ")


def tokens(c) -> Column:
    """Array of word tokens (letters and digits) of a text column, case kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(col, TOKEN_SEPARATOR), lambda t: t != F.lit(""))
