"""affinity: collaborative filtering on Spark DataFrames.

Reads user-item feedback (explicit star ratings and implicit play counts),
validates and splits it, estimates damped biases, trains and tunes ALS
factorizations, measures holdout error and recommends unseen items, in batch
and as streams. See README.md for the jobs and how to run them.
"""

__version__ = "0.1.0"
