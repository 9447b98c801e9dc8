"""Column naming, selection and null filling.

Every renaming is one projection (``toDF`` or ``withColumnsRenamed``), so
the analyzed plan stays small however many columns a table has.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantwatch.functions import lookups as L

_PARQUET_UNSAFE = r"[ ,;{}()\n\t=]"
_PARQUET_UNSAFE_WITH_SLASHES = r"[ ,;{}()\n\t=\\/]"


def sanitize_columns(df: DataFrame, slashes: bool = False) -> DataFrame:
    """Replaces each character Parquet rejects in a name (space , ; { } ( ) newline tab =) with ``_``.

    Case is kept and runs are not collapsed. With ``slashes`` the two slash
    characters are replaced as well.
    """
    pattern = _PARQUET_UNSAFE_WITH_SLASHES if slashes else _PARQUET_UNSAFE
    return df.toDF(*[re.sub(pattern, "_", c) for c in df.columns])


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Strips each name, turns each whitespace run into one ``_`` and lowercases it."""
    return df.toDF(*[re.sub(r"\s+", "_", c.strip()).lower() for c in df.columns])


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercases every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def affix_columns(df: DataFrame, cols: Iterable[str], prefix: str = "", suffix: str = "") -> DataFrame:
    """Renames the listed columns that exist with a prefix and suffix; absent names are ignored."""
    present = {c.lower(): c for c in df.columns}
    mapping = {present[c.lower()]: f"{prefix}{c}{suffix}" for c in cols if c.lower() in present}
    return df.withColumnsRenamed(mapping)


def project_join_keys(problems: DataFrame) -> DataFrame:
    """Housing-department problems narrowed to the join key and the lot key.

    Duplicates are kept on purpose: each matching problem gives one row.
    """
    return problems.select(F.col("unique_key").alias("hpd_unique_key"), F.col("bbl"))


def select_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keeps ``cols`` in the given order; a missing column is an error."""
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drops the listed columns; absent names are ignored."""
    return df.drop(*cols)


def promote_parsed_dates(df: DataFrame) -> DataFrame:
    """Renames the parsed ``*_stand`` timestamps to ``created_date`` and ``closed_date``."""
    return df.withColumnsRenamed({"created_date_stand": "created_date", "closed_date_stand": "closed_date"})


def fill_categorical(df: DataFrame, cols: Iterable[str] = L.GOLD_TEXT_FILL, value: str = L.UNKNOWN) -> DataFrame:
    """Replaces NULL with ``value`` in the listed text columns."""
    return df.fillna(value, subset=list(cols))


def fill_numeric(df: DataFrame, cols: Iterable[str] = L.GOLD_NUMERIC_FILL, value: int = 0) -> DataFrame:
    """Replaces NULL with ``value`` in the listed numeric columns.

    Listed columns that hold text are left untouched, as a numeric fill
    does; cast them first to have them filled.
    """
    return df.fillna(value, subset=list(cols))
