"""Admission cutoff analytics on Spark.

Turns raw cutoff lines, school directories, exam results and fetched web
pages into clean tables, a star schema, reports, forecasts, clusters,
association rules and programme recommendations. Every job is a function of
DataFrames (``operators``) or a runnable job over a data folder (``plans``).
"""

__version__ = "0.1.0"
