"""roadflow: road-traffic sensor analytics on Apache Spark.

The package loads raw sensor readings into a star schema, enriches and reports on
them, profiles data quality, and validates live JSON sensor messages with Structured
Streaming. Every job is a Spark DataFrame plan; batch and streaming share the same
column expressions.

Layout:

* ``functions``  column expressions (parsing, peak hours, derived metrics, messages)
* ``sources``    readers and writers (feed files, warehouse tables, topics, JDBC)
* ``operators``  DataFrame -> DataFrame transforms (dimensions, facts, reports, quality)
* ``plans``      end-to-end batch jobs over a folder of source tables
* ``streaming``  Structured Streaming jobs and their sinks
"""

__version__ = "0.1.0"
