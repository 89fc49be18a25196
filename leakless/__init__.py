"""Leakage-safe tabular modelling on Spark DataFrames.

The package cleans and profiles tables, makes reproducible train / validation /
test splits, learns imputation, encoding and scaling from training rows only,
engineers features, runs exact nearest-neighbour search and regularised linear
and logistic models, tunes and evaluates them, and scores new rows from a saved
bundle.  Every step is a DataFrame job; only bounded state (scalars, level
lists, coefficient vectors) ever reaches the Spark driver.

Layout:

- ``sources``    reading raw inputs, writing tables and reports, model bundles
- ``functions``  column expressions: cleaning, engineered features, hashing
- ``operators``  reusable DataFrame -> DataFrame operators (profiling, splits,
                 encoders, neighbours, linear models, metrics, checks)
- ``plans``      the census, car and loan workflows built from the operators
- ``streaming``  Structured Streaming versions of loan scoring and rule counts
"""

__all__ = ["session"]
