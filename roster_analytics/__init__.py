"""Appearance analytics and bulk quiz processing on Apache Spark.

The library answers "which clubs did a player appear for in a competition" for
every player at once, builds the quiz sheet from a raw appearance feed, draws
reproducible question sets, grades recorded answers, tracks attempts and hint
budgets, and keeps derived tables fresh in batch or with Structured Streaming.

Every operator is a function from DataFrames to DataFrames.  Job functions in
:mod:`roster_analytics.plans` read the stored tables from a folder and return
the result of one job.
"""

import sys

from pyspark import cloudpickle

__all__ = ["COMPETITION"]

# Python functions that run on executors (pandas UDFs, per-key state
# functions) are shipped inside the task, so jobs also work where the package
# is installed on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The competition the quiz is played on unless a job is told otherwise.
COMPETITION = "Champions League"
