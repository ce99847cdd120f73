"""Spark-native consolidation of multi-channel sales and budget workbooks.

The package turns decoded workbook rows (one row per sheet line) into one
partitioned fact table: it cleans text, remaps renumbered agent identities,
allocates what commercial agents bought (sell-in) over the outlet types they
sold to (sell-out), adds the channel hierarchy, and reconciles stored purchase
totals against the raw sheets.  Every step is a ``DataFrame -> DataFrame``
function so Catalyst can plan the whole load as one job.
"""

__all__ = ["schema"]
