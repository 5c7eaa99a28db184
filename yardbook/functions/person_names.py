"""Normalization of person names for matching across spelling variants."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _normalize_unicode(text: Column | str, form: str) -> Column:
    """Normalize Unicode with a pandas UDF, since Spark has no built-in function for it.

    ASCII values are already normalized and are not sent to Python.
    """

    def normalize(values: pd.Series) -> pd.Series:
        return values.astype("string").str.normalize(form)

    text = F.col(text) if isinstance(text, str) else text
    non_ascii_text = F.when(F.octet_length(text) > F.length(text), text)
    return F.coalesce(F.pandas_udf(normalize, "string")(non_ascii_text), text)


def canonical_name(name: Column | str) -> Column:
    """Normalize a name to lowercase NFC, trimming and collapsing spaces. Accents are preserved."""
    return F.regexp_replace(F.trim(F.lower(_normalize_unicode(name, "NFC"))), " +", " ")


def tokenize_name(name: Column | str) -> Column:
    """Split a name into lowercase tokens, removing accents, punctuation and suffixes like Jr."""
    cleaned_name = F.regexp_replace(
        F.lower(_normalize_unicode(name, "NFKD")), r"[^\p{L}\s]", ""
    )
    without_suffix = F.regexp_replace(cleaned_name, r"\s(?:jr|sr|ii|iii|iv)\s*$", "")
    return F.array_remove(F.split(without_suffix, r"\s+"), "")
