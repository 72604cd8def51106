"""Column-name cleaning.

Extract headers such as 'Invoice ID' or 'Unit Price' become invoice_id and
unit_price: strip outer white space, lower-case, turn each run of white space
into one '_', then delete every character other than ASCII letters, digits
and '_'.  Only names are touched, so this is a free projection.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame


KEPT = frozenset(string.ascii_lowercase + string.digits + "_")


def clean_column_name(name: str) -> str:
    return "".join(letter for letter in "_".join(name.lower().split()) if letter in KEPT)


def cleaned_names(names: Sequence[str]) -> list[str]:
    """Cleaned names in order; raises if one cleans to nothing or two collide."""
    out = [clean_column_name(n) for n in names]
    empty = [n for n, c in zip(names, out) if not c]
    if empty:
        raise ValueError(f"column names clean to nothing: {empty}")
    seen: dict[str, str] = {}
    clashes = []
    for original, cleaned in zip(names, out):
        if cleaned in seen:
            clashes.append((seen[cleaned], original, cleaned))
        else:
            seen[cleaned] = original
    if clashes:
        raise ValueError(f"column names clean to the same name: {clashes}")
    return out


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its cleaned name, keeping the order."""
    return df.toDF(*cleaned_names(df.columns))
