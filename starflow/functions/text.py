"""Column expressions for name normalization, file paths and row hashing."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column | str) -> Column:
    """Return whether a string is empty or contains only ASCII whitespace."""
    return F.btrim(text, F.lit(" \t\n\v\f\r")) == ""


def normalize_name(name: Column) -> Column:
    """Normalize a name to lowercase Unicode NFC, collapsing repeated spaces and trimming both ends.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Only names containing
    non-ASCII characters are passed to it.
    """

    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFC", text), na_action="ignore"
        )

    non_ascii_name = F.when(F.octet_length(name) > F.length(name), name)
    return F.trim(
        F.regexp_replace(
            F.lower(F.coalesce(normalize_nfc(non_ascii_name), name)), " +", " "
        )
    )


def parent_dir(path: Column | str) -> Column:
    """Return the part of a path before its last slash, or an empty string if there is no slash."""
    return F.regexp_extract(path, "(?s)^(.*)/", 1)


def fingerprint(*columns: str) -> Column:
    """Compute a 64-bit hash of the given columns. Unlike plain ``xxhash64``, it does not skip nulls."""
    return F.expr(
        "xxhash64(" + ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns) + ")"
    )
