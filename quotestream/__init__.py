"""quotestream: sliding-window analytics over stock quote feeds, built on Spark.

Every analytic is a ``DataFrame -> DataFrame`` function made of Spark's own
expressions, so one definition serves historical tables and Structured
Streaming jobs alike.  See the README for the map of modules.
"""

from quotestream.schema import DEFAULT_WINDOW, Windowing

__all__ = ["DEFAULT_WINDOW", "Windowing"]
