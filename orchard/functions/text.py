"""Text normalisation and tokenising as column expressions.

Everything except Unicode NFKC runs as built-in JVM expressions. Spark SQL has no NFKC
function, so :func:`nfkc` is a vectorised pandas UDF (Arrow batches, one C-level
``unicodedata.normalize`` call per value).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC normal form (full-width letters and digits become ASCII, ligatures split)."""
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else v)


def squeeze_spaces(c: Column) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def normalise_term(c: Column, unicode_nfkc: bool = True) -> Column:
    """NFKC, lower-case, trim and collapse white space: the canonical form of a tag or item."""
    base = nfkc(c) if unicode_nfkc else c
    return squeeze_spaces(F.lower(base))


# Runs of Han characters, or runs of other letters and decimal digits (Java regex syntax).
HAN_RUN = r"\p{IsHan}+"
TOKEN_RUN = r"\p{IsHan}+|[\p{L}\p{Nd}&&[^\p{IsHan}]]+"


def tokenise(c: Column) -> Column:
    """Lower-cased word tokens in text order; Han runs longer than one become character bigrams.

    Pure column expressions: ``regexp_extract_all`` finds the runs, ``transform`` turns each
    Han run into its adjacent pairs, ``flatten`` joins the per-run arrays.
    """
    text = F.lower(nfkc(c))
    runs = F.regexp_extract_all(text, F.lit(f"({TOKEN_RUN})"), 1)

    def expand(run: Column) -> Column:
        n = F.char_length(run)
        bigrams = F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.substring(run, i, 2))
        return F.when(run.rlike(f"^{HAN_RUN}$") & (n > 1), bigrams).otherwise(F.array(run))

    return F.flatten(F.transform(runs, expand))


def compact_body(c: Column) -> Column:
    """NFKC, lower-cased, with all white space removed: the form compared for duplicates."""
    return F.regexp_replace(F.lower(nfkc(c)), r"\s+", "")
