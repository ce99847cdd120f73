"""Generic column operators used to standardise any sheet-shaped DataFrame.

Renames are computed in Python and applied with one ``toDF`` (exact,
case-sensitive, never chained); casts and fills are single projections, so
all of them stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellthrough.functions.arith import zero_filled


def rename_columns(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename headers by exact match; several spellings may share a target.

    Unknown headers pass through.  A rename never chains (``a -> b`` and
    ``b -> c`` turn ``a`` into ``b``).  When two headers of one frame map to
    the same name, the first keeps it and later ones are coalesced into it.
    """
    targets = [aliases.get(c, c) for c in df.columns]
    if len(set(targets)) == len(targets):
        return df.toDF(*targets)
    first: dict[str, list[int]] = {}
    for i, t in enumerate(targets):
        first.setdefault(t, []).append(i)
    tmp = df.toDF(*[f"__c{i}" for i in range(len(targets))])
    return tmp.select(*[
        F.coalesce(*[F.col(f"__c{i}") for i in idx]).alias(t) if len(idx) > 1 else F.col(f"__c{idx[0]}").alias(t)
        for t, idx in first.items()
    ])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns by a column -> type map; a missing column is an error.

    Doubles become text through ``decimal(38,0)`` when whole, so long ids do
    not turn into scientific notation or gain ``.0``.
    """
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise KeyError(f"cannot cast missing columns {missing}")
    kinds = dict(df.dtypes)
    out = {}
    for c, t in types.items():
        col = F.col(c)
        if t == "string" and kinds[c] in ("double", "float"):
            whole = F.floor(col) == col
            col = F.when(whole, col.cast("decimal(38,0)").cast("string")).otherwise(col.cast("string"))
        else:
            col = col.cast(t)
        out[c] = col
    return df.withColumns(out)


def drop_columns(df: DataFrame, columns, strict: bool = True) -> DataFrame:
    """Drop named columns; ``strict`` makes a missing one an error."""
    missing = [c for c in columns if c not in df.columns]
    if strict and missing:
        raise KeyError(f"cannot drop missing columns {missing}")
    return df.drop(*[c for c in columns if c in df.columns])


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def fill_numeric(df: DataFrame) -> DataFrame:
    """Every numeric column with null and NaN turned into 0; each keeps its type."""
    kinds = dict(df.dtypes)
    return df.withColumns({
        c: zero_filled(c).cast(kinds[c]) if kinds[c] in ("double", "float") else F.coalesce(F.col(c), F.lit(0).cast(kinds[c]))
        for c in numeric_columns(df)
    })


def numeric_totals(df: DataFrame, name: str = "Variable") -> DataFrame:
    """``(Variable, Total)`` sums of every numeric column; NaN and null count as 0."""
    cols = numeric_columns(df)
    sums = df.agg(*[F.coalesce(F.sum(zero_filled(c)), F.lit(0.0)).cast("double").alias(c) for c in cols])
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).alias("Total")) for c in cols
    ])))
