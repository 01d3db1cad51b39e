"""Batch and streaming analytics on PySpark for athlete results and film catalogues.

The library is a set of lazy ``DataFrame -> DataFrame`` transforms built from
built-in Spark expressions, so Catalyst plans every job and no Python runs per
row.  ``tally.plans`` holds the ready-made jobs, ``tally.operators`` and
``tally.functions`` the reusable pieces, ``tally.sources`` the readers and
writers, and ``tally.streaming`` the continuously maintained tables.
"""

__version__ = "0.1.0"
