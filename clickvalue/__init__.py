"""Customer analytics for web sessions, built on Spark.

Transforms raw session exports into clean tables, funnels, cohorts, churn labels, visitor features,
revenue predictions, segments and campaign decisions. ``plans`` contains the runnable jobs, which
are composed from ``operators``, ``models``, ``functions``, ``sources`` and ``streaming``.
"""

__version__ = "0.1.0"
