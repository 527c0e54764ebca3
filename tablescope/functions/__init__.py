"""Shared column expressions and distributed helpers (quantiles, row positions, tests)."""
