"""Follow customers whose codes were renumbered.

A customer's codes are linked by the tax ids they share on sheet rows and by the identity rules.  Everything
that any chain of such links joins is one customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellthrough.functions.text import BLANK_PATTERN, clean
from sellthrough.operators.components import connected_components
from sellthrough.operators.standardize import known_sheets
from sellthrough.schema import NULL_TOKEN
from sellthrough.sinks import store

# Codes and tax ids are nodes of one graph; the prefix keeps a code apart from a tax id that reads the same.
_CODE, _TAX_ID = "c", "t"


def _identity(column: str) -> Column:
    """The cleaned value; null where it is missing and so identifies nobody."""
    value = clean(column)
    return F.when((value != NULL_TOKEN) & ~value.rlike(BLANK_PATTERN), value)


def customer_identities(rows: DataFrame, value_remaps: DataFrame) -> DataFrame:
    """``(COD_CLIENTE, customer_id, codes, tax_ids)``: one row for each customer code of the known sheets.

    ``customer_id`` is the smallest of the customer's codes on sheet rows, ``codes`` how many there are and
    ``tax_ids`` the number of distinct tax ids on their rows.  Rules link codes with codes and tax ids with tax ids, also
    through values that no row holds.  Missing values ('nan', empty or blank) link nothing.
    """
    spark = rows.sparkSession
    # Distinct spellings are few next to the rows, so they are found before cleaning.
    spelled = known_sheets(rows).select("COD_CLIENTE", "NIF").distinct()
    pairs = store.stage(
        spelled.select(_identity("COD_CLIENTE").alias("code"), _identity("NIF").alias("tax_id")).where("code is not null").distinct(),
        store.fresh_folder(spark, "identities"))
    code, tax_id = F.concat(F.lit(_CODE), "code"), F.concat(F.lit(_TAX_ID), "tax_id")
    kind = F.when(F.col("column_name") == "COD_CLIENTE", _CODE).when(F.col("column_name") == "NIF", _TAX_ID)
    rules = value_remaps.select(kind.alias("kind"), _identity("old_value").alias("old"), _identity("new_value").alias("new"))
    links = pairs.select(code.alias("a"), tax_id.alias("b")).unionByName(
        rules.select(F.concat("kind", "old").alias("a"), F.concat("kind", "new").alias("b")))
    roots = connected_components(links)

    nodes = pairs.select(code.alias("node")).unionByName(pairs.select(tax_id.alias("node"))).where("node is not null").distinct()
    members = store.stage(nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root")),
                          store.fresh_folder(spark, "members"))
    is_code = F.col("node").startswith(_CODE)
    value = F.substring("node", 2, 2**31 - 1)
    customers = members.groupBy("root").agg(
        F.min(F.when(is_code, value)).alias("customer_id"), F.count_if(is_code).alias("codes"), F.count_if(~is_code).alias("tax_ids"))
    return members.where(is_code).select("root", value.alias("COD_CLIENTE")).join(customers, "root").select(
        "COD_CLIENTE", "customer_id", "codes", "tax_ids")
