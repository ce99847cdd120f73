"""Readers for the input tables, raw workbook cells and the input folder listing."""
