"""botsight: spot accounts that play with cheat plugins from how often they act.

The library turns raw game-server log lines into per actor-day action rates,
labels them from a per-day list of flagged actors, trains and compares five
classifiers with ``pyspark.ml`` and reports their hold-out quality.  Every
step is a function from DataFrames to DataFrames, so Catalyst plans the work
and the same code runs on a laptop or on a large cluster.
"""

__version__ = "0.1.0"
