"""starprep: prepare tables for a dimensional warehouse with PySpark.

The package is a set of plain DataFrame functions built from Spark built-ins:

* ``sources``   -- read and write tables under storage roots and in JDBC databases.
* ``functions`` -- column transforms: renaming projections, NULL sentinels,
  time-zone shifts and integer date keys.
* ``operators`` -- table operators: surrogate keys, schema gates, delivery
  de-duplication, dimension key lookups, point-in-time joins, chain resolution.
* ``plans``     -- the warehouse jobs of a transit operator built from the above:
  dimension and fact loads, incremental loads, quality checks and reports.
* ``streaming`` -- the same tap fact and counts kept up to date with
  Structured Streaming.

Every transform takes a DataFrame first and returns a DataFrame, so it composes
with ``DataFrame.transform``.
"""

__version__ = "0.1.0"
