"""tripweave: origin-destination trip ingest and weekly reporting on Apache Spark.

Trip files land as CSV text; they are normalized into a typed, append-only trips
table, and reports (weekly average trips per active day, region rankings, data
source activity, data quality) are computed on that table with DataFrame
operations that Catalyst can push down, prune and partially aggregate.

Subpackages:

* ``functions``  column expressions: WKT point parsing, trip time parsing,
  Sunday-based calendar fields, region canonical form.
* ``operators``  DataFrame -> DataFrame transformations (filters, normalization,
  weekly averages, rankings, quality checks, request answering, sketches).
* ``sources``    readers and writers: landed CSV files, the Parquet trips table,
  JDBC databases, CSV staging areas, versioned report tables.
* ``plans``      end-to-end jobs over a folder of tables, one per report or load.
* ``streaming``  Structured Streaming jobs: file-arrival ingest and running
  aggregates with durable checkpoints.
"""

from tripweave.schema import RAW_COLUMNS, RAW_SCHEMA, STORED_COLUMNS, STORED_SCHEMA

__all__ = ["RAW_COLUMNS", "RAW_SCHEMA", "STORED_COLUMNS", "STORED_SCHEMA"]
