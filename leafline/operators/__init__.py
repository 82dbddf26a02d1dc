"""Operators that transform DataFrames or fit small summaries. They don't reference storage paths."""
