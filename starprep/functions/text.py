"""Tidying of text codes and names.

Codes arrive with stray spaces and mixed case; names may arrive in decomposed
Unicode.  These helpers give the one normal form used for matching and output.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def code(c: Column) -> Column:
    """Trimmed, upper-cased code (stop codes, currencies); NULL stays NULL."""
    return F.upper(F.trim(c))


def label(c: Column) -> Column:
    """Trimmed, lower-cased label (statuses, categories, modes); NULL stays NULL."""
    return F.lower(F.trim(c))


@pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: Column) -> Column:
    """Unicode NFC form of a text column.

    Spark has no built-in Unicode normalisation, so this runs as an Arrow-batched
    pandas UDF; use it on register-sized columns such as names, not on facts.
    """
    return _nfc(c)


def tidy_name(c: Column) -> Column:
    """NFC-normalised, trimmed name with its case kept."""
    return F.trim(nfc(c))
