"""Validation and profiling of hospital-records extracts with Spark.

Packages: ``sources`` (tables, feed lines, text sinks), ``functions`` (column
expressions), ``operators`` (generic DataFrame operators), ``plans`` (the hospital
queries and jobs) and ``streaming`` (continuous ingest and counting).
"""

__version__ = "0.1.0"
