"""Bronze text as a type-inferring landing step prints it.

Some landing tools read an extract, infer each column's type over the whole
file and print every value back as text.  Runs that must match such bronze
value for value rewrite raw text the same way:

* missing values (NULL, empty, or one of `MISSING_MARKERS`) print ``nan``; white space
  alone is text;
* a column with nothing missing whose values are all integers prints plain
  integers ('007' and '+7' print '7');
* otherwise a column whose present values are all numbers prints each as the
  shortest decimal of its double, with a fraction and no exponent ('01234'
  prints '1234.0');
* otherwise a column of only true/false words, any case, prints True/False;
* any other column keeps its text.

Spaces and tabs around numbers don't count.

The verdict per column comes from one distributed aggregation returning one
row of booleans (one job for any number of tables); the rewrite is then a
projection.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.casts import INTEGER_PATTERN, NUMBER_PATTERN, plain_decimal_text

# Texts that the landing step reads as a missing value.
MISSING_MARKERS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def is_missing(c: Column) -> Column:
    return c.isNull() | (c == "") | c.isin(*MISSING_MARKERS)


def unpadded(c: Column) -> Column:
    return F.btrim(c, F.lit(" \t"))


def _flags(c: Column) -> list[Column]:
    missing = is_missing(c)
    return [
        F.bool_or(missing),
        F.bool_and(missing | unpadded(c).rlike(INTEGER_PATTERN)),
        F.bool_and(missing | unpadded(c).rlike(NUMBER_PATTERN)),
        F.bool_and(missing | F.lower(c).isin("true", "false")),
    ]


def _verdict_row(df: DataFrame) -> DataFrame:
    """One row holding every column's four flags, as JSON text keyed f<column>_<flag>."""
    aggs = []
    for i, name in enumerate(df.columns):
        aggs.extend(f.alias(f"f{i}_{j}") for j, f in enumerate(_flags(F.col(f"`{name}`"))))
    return df.agg(*aggs).select(F.to_json(F.struct("*")).alias("verdict"))


def _rewrite(df: DataFrame, verdict: dict) -> DataFrame:
    out = []
    for i, name in enumerate(df.columns):
        any_missing, all_int, all_num, all_bool = (verdict.get(f"f{i}_{j}") for j in range(4))
        c = F.col(f"`{name}`")
        missing = is_missing(c)
        if not any_missing and all_int:
            # As text, so that integers of any length print in full.
            printed = F.regexp_replace(F.regexp_replace(unpadded(c), "^[+]?(-?)0*(?=[0-9])", "$1"), "^-0$", "0")
        elif all_num:
            printed = plain_decimal_text(unpadded(c).try_cast("double"))
        elif all_bool:
            printed = F.when(F.lower(c) == "true", F.lit("True")).otherwise(F.lit("False"))
        else:
            printed = c
        out.append(F.when(missing, F.lit("nan")).otherwise(printed).alias(name))
    return df.select(*out)


def stringify_inferred(df: DataFrame) -> DataFrame:
    """Rewrite every text column of ``df`` as described in the module docstring."""
    return stringify_inferred_tables({"t": df})["t"]


def stringify_inferred_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """`stringify_inferred` for several tables, judging all of them in one Spark job."""
    names = list(tables)
    parts = [_verdict_row(tables[n]).select(F.lit(n).alias("table"), "verdict") for n in names]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    verdicts = {r["table"]: json.loads(r["verdict"]) for r in union.collect()}
    return {n: _rewrite(tables[n], verdicts[n]) for n in names}
