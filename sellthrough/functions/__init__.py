"""Column functions: text cleaning, month codes, guarded arithmetic."""
