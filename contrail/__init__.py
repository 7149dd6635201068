"""contrail: flight-operations analytics on Spark.

Raw on-time flight records become a star-schema warehouse (``sources``,
``operators``), which the reports (``plans.reports``), profiles
(``operators.profiling``), streams (``streaming``) and delay models (``ml``)
work on.  ``plans.jobs`` and ``ml.jobs`` expose every job as a function of
``(spark, input_dir)``; ``python -m contrail`` runs them from a shell.
"""

__version__ = "0.1.0"
