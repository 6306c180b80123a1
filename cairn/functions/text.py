"""Text keys that ignore case and accents, for matching people across exports."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_text(value: str | None) -> str | None:
    """Trimmed, case-folded text in compatibility decomposition, without combining marks."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value.strip().casefold())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def trimmed(col: Column | str) -> Column:
    """Text without white space, as Unicode defines it, at its ends."""
    return F.regexp_replace(col, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")


def fold_key(col: Column) -> Column:
    """``fold_text`` of a column. Spark has no Unicode normalisation, so Python folds whole batches."""

    @F.pandas_udf("string")
    def fold(values: pd.Series) -> pd.Series:
        return values.map(fold_text, na_action="ignore")

    return fold(col)
