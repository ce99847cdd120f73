"""Writers for the fact table, staging tables and reports."""
