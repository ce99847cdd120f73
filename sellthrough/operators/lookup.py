"""Typology-to-channel lookup and the channel hierarchy columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellthrough.functions.text import clean_or_token
from sellthrough.schema import LOOKUP_COLUMNS


def scan_lookup(typology_channels: DataFrame) -> DataFrame:
    """The lookup with its text cleaned (null -> 'nan'); repeats and collisions stay."""
    return typology_channels.select(*[clean_or_token(c).alias(c) for c in LOOKUP_COLUMNS])


def enrich_lookup(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join on ``TIPOLOGIA``, adding ``CANAL`` and ``SUB_CANAL``.

    Every matching lookup row gives a row, so duplicate typologies multiply
    rows; no match leaves both columns null.
    """
    side = (lookup.select(
        F.col("TIPOLOGIA").alias("__lk_typ"), "CANAL", "SUB_CANAL"
    ))
    return (
        df.join(side, F.col("TIPOLOGIA") == F.col("__lk_typ"), "left").drop("__lk_typ")
    )


def lookup_duplicates(typology_channels: DataFrame) -> DataFrame:
    """Cleaned typologies that occur in two or more lookup rows."""
    raw = typology_channels.select(
        clean_or_token("TIPOLOGIA").alias("TIPOLOGIA"), F.col("TIPOLOGIA").alias("raw")
    )
    return (
        raw.groupBy("TIPOLOGIA")
        .agg(F.count(F.lit(1)).alias("entries"), F.countDistinct("raw").alias("spellings"))
        .where(F.col("entries") >= 2)
    )
