"""Scalar column functions: exact decimals, calendar, geography, names."""
