"""Keyed DataFrame operators: cleaning, indicators, signals, accounting, returns, statistics."""
