"""Compositions of operators into backtests and jobs."""
