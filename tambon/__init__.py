"""tambon: Spark jobs for a multi-tenant complaint-handling system.

Subpackages: ``sources`` (table scans with declared schemas), ``functions``
(column helpers), ``operators`` (reusable DataFrame operators), ``plans``
(the reports, checks and summaries) and ``streaming`` (stream jobs).
Every job takes DataFrames, or a SparkSession and a data folder through its
``run_*`` wrapper, and returns a DataFrame.
"""
