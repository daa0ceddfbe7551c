"""Per-row character occurrence counts as native expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters counted by default: lower-case ASCII letters a-z, then digits 0-9.
ALPHANUMERIC = string.ascii_lowercase + string.digits


def occurrences(c: Column, ch: str) -> Column:
    """Non-overlapping occurrences of the single character ``ch`` in ``c`` (case-sensitive)."""
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def char_count_columns(c: Column, alphabet: str = ALPHANUMERIC, prefix: str = "n_") -> list[Column]:
    """One integer column ``n_<ch>`` per character of ``alphabet``."""
    return [occurrences(c, ch).alias(f"{prefix}{ch}") for ch in alphabet]
