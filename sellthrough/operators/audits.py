"""Data-quality audits of the input and of the allocation.

Audits aggregate before they compare: values are deduplicated before any
Python cleaning, and workbook content is compared through order-independent
fingerprints instead of pairing workbooks row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellthrough.functions.joined import dealt_out, joined_text, split_text
from sellthrough.functions.text import BLANK_PATTERN, clean, clean_or_token
from sellthrough.operators.allocate import street_totals
from sellthrough.operators.rollup import purchase_groups, street_rows
from sellthrough.operators.standardize import remap_rules
from sellthrough.sinks import store
from sellthrough.schema import (
    DIMENSIONS, HIERARCHY_LEVELS, KEYS, KNOWN_SHEETS, REMAPPED_COLUMNS, SALES, SHEET,
    SHEET_CHAINS, SHEET_COLUMNS, SHEET_DIGITAL, SHEET_DIRECT, SHEET_PURCHASES, SHEET_STREET,
    SOURCE_ID,
)


def _stack(df: DataFrame, pairs: list[tuple[str, Column]], name_col: str, value_col: str) -> DataFrame:
    """One row per (input row, pair): the pair's name and value (an explode, not a join)."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs
    ])))


def duplicate_lines(rows: DataFrame) -> DataFrame:
    """Sheet lines occurring more than once within a workbook and sheet, equal in every column.

    Null is equal to null and NaN to NaN.  Apart from the returned columns, lines are compared by two
    64-bit hashes, so that few bytes of each are shuffled; different lines collide with negligible probability.
    """
    shown = (SOURCE_ID, SHEET, "COD_CLIENTE", "MES")
    h1, h2 = _row_hashes(rows, SHEET_COLUMNS)
    return (
        rows.select(joined_text(shown).alias("__shown"), h1.alias("__h1"), h2.alias("__h2")).transform(dealt_out, "__h1")
        .groupBy("__shown", "__h1", "__h2").agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .transform(split_text, "__shown", shown)
        .select(*shown, "copies")
    )


def _row_hashes(rows: DataFrame, columns) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row; nulls are hashed by position."""
    parts = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return F.xxhash64(*parts), F.xxhash64(F.lit("sellthrough"), *reversed(parts))


def workbook_fingerprints(rows: DataFrame) -> DataFrame:
    """Per workbook, an order-independent fingerprint of its multiset of rows.

    Row count plus the exact (decimal) sums of two 64-bit row hashes: equal
    content always gives equal fingerprints, and different content collides
    with negligible probability.  Partial aggregation keeps a huge workbook
    from landing in one task.
    """
    content = [c for c in SHEET_COLUMNS if c != SOURCE_ID]
    h1, h2 = _row_hashes(rows, content)
    return rows.groupBy(SOURCE_ID).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(h1.cast("decimal(38,0)")).alias("__h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("__h2"),
    )


def duplicate_workbooks(rows: DataFrame) -> DataFrame:
    """Workbooks whose content equals another's, with the smallest such other name.

    Built from aggregates, not a window: a large group of identical
    workbooks is reduced by partial aggregation to its two smallest names,
    and joining them back lets AQE split the group over many tasks.
    """
    fp = workbook_fingerprints(rows).withColumn("__fp", F.struct("rows", "__h1", "__h2"))
    stats = fp.groupBy("__fp").agg(
        F.count(F.lit(1)).alias("__n"), F.min(SOURCE_ID).alias("__first")
    ).where(F.col("__n") >= 2)
    members = fp.join(stats, "__fp")
    second = (
        members.where(F.col(SOURCE_ID) != F.col("__first"))
        .groupBy("__fp").agg(F.min(SOURCE_ID).alias("__second"))
    )
    return members.join(second, "__fp").select(
        SOURCE_ID,
        F.when(F.col(SOURCE_ID) == F.col("__first"), F.col("__second"))
        .otherwise(F.col("__first")).alias("same_as"),
        "rows",
    )


def workbook_sheet_inventory(rows: DataFrame) -> DataFrame:
    """Rows per known sheet and of unknown sheets, per workbook, and whether it can load."""
    sheet = F.col(SHEET)

    def count_if(cond: Column, name: str) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long").alias(name)

    inv = rows.groupBy(SOURCE_ID).agg(
        count_if(sheet == SHEET_DIRECT, "sin_gc_ac"),
        count_if(sheet == SHEET_DIGITAL, "digital"),
        count_if(sheet == SHEET_CHAINS, "gc"),
        count_if(sheet == SHEET_PURCHASES, "compras"),
        count_if(sheet == SHEET_STREET, "calle"),
        count_if(~sheet.isin(*KNOWN_SHEETS), "unknown"),
    )
    return inv.withColumn("loadable", (F.col("compras") > 0) & (F.col("calle") > 0))


def hierarchy_code_conflicts(rows: DataFrame) -> DataFrame:
    """Product codes carrying more than one cleaned name, per hierarchy level."""
    pairs = rows.select(F.inline(F.array(*[
        F.struct(F.lit(code).alias("level"), F.col(code).alias("code"), F.col(name).alias("name"))
        for code, name in HIERARCHY_LEVELS
    ]))).where(F.col("code").isNotNull() & F.col("name").isNotNull())
    raw = pairs.distinct()
    cleaned = raw.select("level", "code", clean("name").alias("name")).distinct()
    return (
        cleaned.groupBy("level", "code").agg(F.count(F.lit(1)).alias("names"))
        .where(F.col("names") >= 2)
    )


def customer_identity_conflicts(standard: DataFrame) -> DataFrame:
    """Agent codes with several names or tax ids after remapping, per workbook."""
    purchases = standard.where(F.col(SHEET) == SHEET_PURCHASES)
    counts = purchases.groupBy(SOURCE_ID, "COD_CLIENTE").agg(
        F.countDistinct("NOM_CLIENTE").alias("names"), F.countDistinct("NIF").alias("nifs")
    )
    return counts.where((F.col("names") > 1) | (F.col("nifs") > 1))


def value_counts(rows: DataFrame, columns) -> DataFrame:
    """``(column, value, rows)`` for every non-null value of the given columns."""
    stacked = _stack(rows, [(c, F.col(c)) for c in columns], "column", "value")
    return (
        stacked.where(F.col("value").isNotNull())
        .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    )


def empty_after_cleaning(rows: DataFrame) -> DataFrame:
    """Text values that cleaning reduces to nothing or to whitespace, per column."""
    counts = value_counts(rows, DIMENSIONS)
    return counts.where(clean("value").rlike(BLANK_PATTERN)).select("column", "value", "rows")


def month_number(rows: DataFrame, month_codes: DataFrame) -> DataFrame:
    """Month number of every spelling of ``MES`` (exact match), with its row count."""
    counts = rows.groupBy("MES").agg(F.count(F.lit(1)).alias("rows"))
    codes = (month_codes.select(F.col("code").alias("__code"), "month_no"))
    return counts.join(codes, F.col("MES") == F.col("__code"), "left").select(
        "MES", F.col("month_no").cast("int").alias("month_no"), "rows"
    )


def _key_stats(standard: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Per allocation key: purchase sums, group count, distinct names, and street totals."""
    groups = purchase_groups(standard) if groups is None else groups
    per_key = groups.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("k"), F.countDistinct("NOM_CLIENTE").alias("names"),
        *[F.sum(m).alias(f"P_{m}") for m in SALES],
    )
    street = street_totals(standard).select(
        *KEYS, F.lit(True).alias("has_street"), *[F.col(m).alias(f"S_{m}") for m in SALES]
    )
    return per_key.join(street, list(KEYS), "left")


def unmatched_purchases(standard: DataFrame) -> DataFrame:
    """Purchase groups whose keys match no street row: their sales never reach the fact table."""
    groups = purchase_groups(standard)
    street_keys = street_rows(standard).select(*KEYS).distinct()
    return groups.join(street_keys, list(KEYS), "left_anti").select(
        *KEYS, "NOM_CLIENTE", "VENTA_NETA_COP", "VENTA_NETA_KG"
    )


def zero_weight_keys(standard: DataFrame) -> DataFrame:
    """Allocation keys and measures whose street total is exactly zero."""
    stats = _key_stats(standard).where(F.col("has_street"))
    long = stats.select(*KEYS, F.inline(F.array(*[
        F.struct(F.lit(m).alias("Variable"), F.col(f"S_{m}").alias("__s"),
                 F.col(f"P_{m}").alias("purchase"))
        for m in SALES
    ])))
    return long.where(F.col("__s") == 0).select(*KEYS, "Variable", "purchase")


def multi_group_keys(standard: DataFrame) -> DataFrame:
    """Keys with street rows and several purchase groups (allocated total is their mean)."""
    stats = _key_stats(standard)
    return stats.where(F.col("has_street") & (F.col("k") >= 2)).select(
        *KEYS, F.col("k").alias("groups"), "names"
    )


def orphan_street_sales(standard: DataFrame) -> DataFrame:
    """Street-row keys that match no purchase group, with their row count and net sales."""
    keys = street_rows(standard).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("VENTA_NETA_COP").alias("VENTA_NETA_COP")
    )
    group_keys = purchase_groups(standard).select(*KEYS).distinct()
    return keys.join(group_keys, list(KEYS), "left_anti")


def allocation_gap_breakdown(standard: DataFrame) -> DataFrame:
    """Purchase sales lost by the allocation, per measure and cause.

    ``no_match``: groups whose keys have no street row; ``zero_total``: keys
    whose street total of the measure is 0; ``several_groups``: keys with
    ``k > 1`` groups, where ``(1 - 1/k)`` of the groups' sum is lost.  The
    three add up to purchases minus allocated sales.
    """
    stats = _key_stats(standard)
    has = F.coalesce(F.col("has_street"), F.lit(False))
    sums = []
    for m in SALES:
        p, s = F.col(f"P_{m}"), F.col(f"S_{m}")
        sums += [
            F.sum(F.when(~has, p)).alias(f"no_match|{m}"),
            F.sum(F.when(has & (s == 0), p)).alias(f"zero_total|{m}"),
            F.sum(F.when(has & (s != 0) & (F.col("k") > 1), (1 - 1 / F.col("k")) * p))
            .alias(f"several_groups|{m}"),
        ]
    totals = stats.agg(*sums)
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("Variable"), F.lit(cause).alias("cause"),
                 F.coalesce(F.col(f"`{cause}|{m}`"), F.lit(0.0)).alias("amount"))
        for m in SALES for cause in ("no_match", "zero_total", "several_groups")
    ])))


def remap_rule_usage(rows: DataFrame, value_remaps: DataFrame) -> DataFrame:
    """Purchase rows each identity rule changes, and whether its target is another rule's source.

    Raw values are counted first and only the distinct ones are cleaned.
    """
    purchases = rows.where(F.col(SHEET) == SHEET_PURCHASES)
    raw = (
        _stack(purchases, [(c, F.col(c)) for c in REMAPPED_COLUMNS], "column", "value")
        .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    )
    hits = (
        raw.select("column", clean_or_token("value").alias("value"), "rows")
        .groupBy("column", "value").agg(F.sum("rows").alias("hits"))
    )
    rules = remap_rules(value_remaps)
    targets = rules.select(
        F.col("column_name").alias("__c"), F.col("old_value").alias("__target")
    )
    with_hits = rules.join(
        hits, (F.col("column_name") == F.col("column")) & (F.col("old_value") == F.col("value")), "left"
    )
    chained = with_hits.join(
        targets,
        (F.col("column_name") == F.col("__c")) & (F.col("new_value") == F.col("__target"))
        & (F.col("__target") != F.col("old_value")),
        "left",
    )
    return chained.groupBy("column_name", "old_value", "new_value").agg(
        F.coalesce(F.max("hits"), F.lit(0)).cast("long").alias("hits"),
        F.max(F.col("__target").isNotNull()).alias("chained"),
    )


def _chain_ends(edges: DataFrame) -> DataFrame:
    """``column, value, end, hops, least, open``: where the edges ``(column, value, next)`` lead from each value.

    Each pass joins all paths to those that begin where they end, so their length doubles.  ``open`` paths never end:
    they lead into a cycle, ``end`` lies on it, and ``least`` is the smallest value passed.
    """
    paths = edges.select("column", "value", F.col("next").alias("end"), F.lit(1).cast("long").alias("hops"), F.least("value", "next").alias("least"))
    length, before = 1, -1
    while True:
        onward = paths.select(F.col("column").alias("_column"), F.col("value").alias("_value"), F.col("end").alias("_end"),
                              F.col("hops").alias("_hops"), F.col("least").alias("_least"))
        # Paths in a cycle grow without end, but their hops are not used; the bound keeps them from overflowing.
        paths = paths.join(onward, (F.col("column") == F.col("_column")) & (F.col("end") == F.col("_value")), "left").select(
            "column", "value", F.coalesce("_end", "end").alias("end"),
            F.least(F.col("hops") + F.coalesce("_hops", F.lit(0)), F.lit(2**40)).alias("hops"),
            F.least("least", "_least").alias("least"), F.col("_end").isNotNull().alias("open")).checkpoint()
        length *= 2
        going = paths.where("open").count()
        # Every pass closes some path that has an end, so an equal number means that only cycles are left.
        if not going or going == before and length >= going:
            return paths
        before = going


def remap_chains(value_remaps: DataFrame) -> DataFrame:
    """Follow each rule's chain of replacements to its final value, detecting cycles.

    A chain ends at a value that is no rule's source, or whose rule has a null target.  One that
    returns to a value it has visited is a cycle: ``final`` is null and ``hops`` counts the edges before the
    repeat.  The number of passes grows with the logarithm of the longest chain.
    """
    store.shared_root(value_remaps.sparkSession)  # checkpoints need the shared folder
    rules = remap_rules(value_remaps)
    edges = rules.where("new_value is not null").select(
        F.col("column_name").alias("column"), F.col("old_value").alias("value"), F.col("new_value").alias("next"))
    paths = _chain_ends(edges)
    found = paths.where("not open").select("column", "value", "end", "hops", F.lit(False).alias("cycle"))
    endless = paths.where("open")
    if not endless.isEmpty():
        on_cycle = endless.select("column", F.col("end").alias("value")).distinct().join(endless, ["column", "value"]).select(
            "column", "value", "least")
        sizes = on_cycle.groupBy("column", "least").agg(F.count("*").alias("size"))
        sizes = on_cycle.join(sizes, ["column", "least"]).select("column", F.col("value").alias("end"), "size")
        # Without the edges within cycles, every path ends where it enters one.
        entries = _chain_ends(edges.join(endless, ["column", "value"], "left_semi").join(on_cycle, ["column", "value"], "left_anti"))
        reached = entries.select("column", "value", "end", "hops").unionByName(
            on_cycle.select("column", "value", F.col("value").alias("end"), F.lit(0).cast("long").alias("hops")))
        found = found.unionByName(reached.join(sizes, ["column", "end"]).select(
            "column", "value", F.lit(None).cast("string").alias("end"), (F.col("hops") + F.col("size") - 1).alias("hops"),
            F.lit(True).alias("cycle")))
    found = found.select(F.col("column").alias("column_name"), F.col("value").alias("old_value"), "end", "hops", "cycle")
    return rules.join(found, ["column_name", "old_value"], "left").select(
        "column_name", "old_value",
        F.when(F.col("cycle").isNull(), F.col("old_value")).otherwise(F.col("end")).alias("final"),
        F.coalesce("hops", F.lit(0)).cast("int").alias("hops"),
        F.coalesce("cycle", F.lit(False)).alias("cycle"),
    )


def agent_street_coverage(standard: DataFrame) -> DataFrame:
    """Per workbook and agent: how much of its purchases found street rows, and was allocated.

    ``purchases`` is the agent's purchase net sales, ``matched`` the part on
    keys with street rows, ``allocated`` what the allocation places (``P / k``
    per key with a non-zero street total), and ``coverage = matched /
    purchases`` (null when purchases are 0).  Agents with low coverage report
    their sell-out poorly.  One aggregation over per-key statistics.
    """
    stats = _key_stats(standard)
    has = F.coalesce(F.col("has_street"), F.lit(False))
    p, s = F.col("P_VENTA_NETA_COP"), F.col("S_VENTA_NETA_COP")
    per_agent = stats.groupBy(SOURCE_ID, "COD_CLIENTE").agg(
        F.sum(p).alias("purchases"),
        F.sum(F.when(has, p).otherwise(0.0)).alias("matched"),
        F.sum(F.when(has & (s != 0), p / F.col("k")).otherwise(0.0)).alias("allocated"),
    )
    return per_agent.withColumn(
        "coverage", F.when(F.col("purchases") != 0, F.col("matched") / F.col("purchases"))
    )
