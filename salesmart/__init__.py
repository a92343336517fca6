"""salesmart: a Spark library for refill-depot sales ledgers.

It conforms hand-typed worksheet exports into a validated star schema (a sales
fact with date, customer and service dimensions), keeps a stored mart up to
date, rolls sales up into gap-free weekly series, and backtests and forecasts
weekly demand for many series in parallel.
"""

__version__ = "0.1.0"
