"""Structured Streaming jobs: load workbooks as they arrive, keep running purchase totals."""
