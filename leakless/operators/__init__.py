"""Reusable DataFrame operators: profiling, splits, encoders, neighbours, linear models, metrics."""
