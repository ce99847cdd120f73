"""End-to-end jobs: the weighted purchase allocation, the fact-table load and reconciliation."""
