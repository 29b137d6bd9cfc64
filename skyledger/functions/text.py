"""String functions with no Spark built-in equivalent.

These are pandas UDFs that run in Python, so the jobs apply them only to catalogs, never to observations. Each
UDF is a self-contained closure, so executors do not have to import this package.
"""

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName


def tidy_text(text: ColumnOrName) -> Column:
    """Decompose ligatures, strip accents and normalize whitespace, preserving case and nulls.

    An accent is a character with a non-zero combining class after NFKD. This preserves stroked letters, as well as
    the vowel signs of Indic scripts, which would be lost by removing every Unicode mark.
    """

    @F.pandas_udf("string")
    def normalize_text(values: pd.Series) -> pd.Series:
        decomposed = values.astype("string[python]").str.normalize("NFKD")
        accents = filter(unicodedata.combining, set(decomposed.str.cat()))
        unaccented = decomposed.str.translate(dict.fromkeys(map(ord, accents)))
        return unaccented.str.replace(r"\s+", " ", regex=True).str.strip()

    return normalize_text(text)


def shortest_decimal(number: ColumnOrName) -> Column:
    """Format a double as the shortest round-trip decimal string without an exponent, e.g. ``7.0`` or ``-0.0004``."""

    @F.pandas_udf("string")
    def format_decimal(values: pd.Series) -> pd.Series:
        formatted = values.map(
            lambda value: np.format_float_positional(value, trim="0"),
            na_action="ignore",
        )
        return formatted.astype("string[python]")

    return format_decimal(number)
