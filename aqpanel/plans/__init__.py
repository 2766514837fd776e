"""Compositions of sources and operators: the preparation job, reports, backtests and models."""
