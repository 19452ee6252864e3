"""shoplens: data cleaning and retail sales analytics on Apache Spark.

Every operator is a function over Spark DataFrames built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans partial aggregation; nothing is collected to the driver except
single-row statistics.

Subpackages:

* ``sources``   - reading and writing tables and CSV files, declared table specs.
* ``functions`` - column expressions (names, month labels, rounding, parsing).
* ``operators`` - reusable DataFrame operators (profiling, cleaning, checks,
  ordering, graph and basket operators).
* ``plans``     - the named jobs and reports over the shop and catalog tables.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
