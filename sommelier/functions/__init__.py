"""Reusable column expressions (text cleaning, field parsing, arrays)."""
