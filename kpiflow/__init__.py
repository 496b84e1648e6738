"""kpiflow: advertising and insurance KPI pipelines built from Spark DataFrame operators.

Subpackages:

* ``sources``   - declared schemas, readers for the raw tables, file sinks and catalog helpers.
* ``functions`` - column expressions: name tokens, number parsing, half-up rounding, dates.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (versioning, joins, rollups,
  rolling windows, validation, profiling, star schema, customer metrics).
* ``plans``     - the jobs themselves: each takes a SparkSession and the folder holding the
  raw tables, and returns the job's result as a DataFrame.
* ``streaming`` - the same rollups kept current from the report-line feed read as a stream.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
