"""Text cleaning.

``clean(x)`` applies Unicode NFKD decomposition and then drops every character
that is not an ASCII letter, ASCII digit or ASCII whitespace (tab, LF, VT, FF,
CR, the separators 0x1C-0x1F and space).  It does not trim, change case or
collapse spaces.  Spark has no NFKD function, so the column form is an Arrow
UDF: each batch is normalised and filtered by Arrow's C++ string kernels
(``utf8_normalize`` and an RE2 replacement), with no Python object per value.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellthrough.functions.shipping import ship_by_value
from sellthrough.schema import NULL_TOKEN

ship_by_value(__name__)

# Everything but ASCII letters, digits and the characters Python counts as ASCII whitespace.
STRIP_PATTERN = r"[^A-Za-z0-9\t\n\x0b\x0c\r\x1c-\x1f ]"
# Cleaned values made only of these characters carry no identity.
BLANK_PATTERN = r"^[\t\n\x0b\x0c\r\x1c-\x1f ]*$"


def clean_array(values: pa.Array) -> pa.Array:
    """Clean an Arrow string array; nulls stay null."""
    decomposed = pc.utf8_normalize(values, form="NFKD")
    return pc.replace_substring_regex(decomposed, pattern=STRIP_PATTERN, replacement="")


def clean_value(text: str | None) -> str | None:
    """Clean one Python string; ``None`` stays ``None``."""
    if text is None:
        return None
    return clean_array(pa.array([text], type=pa.string()))[0].as_py()


@F.arrow_udf(T.StringType())
def clean_text_udf(values: pa.Array) -> pa.Array:
    return clean_array(values)


def clean(col: Column | str) -> Column:
    """Cleaned form of a string column; null stays null."""
    return clean_text_udf(F.col(col) if isinstance(col, str) else col)


def clean_or_token(col: Column | str) -> Column:
    """Cleaned form with missing text turned into the ``'nan'`` token."""
    return F.coalesce(clean(col), F.lit(NULL_TOKEN))


def clean_text_columns(df: DataFrame, columns) -> DataFrame:
    """Clean the given text columns in place; null becomes ``'nan'``.

    All columns go through one Python evaluation node, so each row crosses
    the JVM/Python boundary once however many columns are cleaned.
    """
    return df.withColumns({c: clean_or_token(c) for c in columns})


def distinct_cleaned_values(rows: DataFrame, columns) -> DataFrame:
    """Every distinct non-null value of the given columns with its cleaned form.

    Values are deduplicated before cleaning, so Python sees each value once
    per task instead of once per row.
    """
    values = (
        rows.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return values.select("value", clean("value").alias("cleaned"))
