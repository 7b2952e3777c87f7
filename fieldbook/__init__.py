"""fieldbook: batch and streaming analytics on Spark DataFrames.

The package turns raw records (fixed-width weather lines, CSV, JSON Lines,
Parquet and JDBC tables) into typed tables and answers questions about them
with Spark's own DataFrame and SQL operators.

Subpackages:

* ``sources``   -- readers for text, CSV, JSON, Parquet, JDBC and object stores
* ``functions`` -- column expressions: lenient number and date parsing,
  fixed-width layouts, statistics
* ``operators`` -- reusable DataFrame operators: sinks and exports, catalog
  tables, de-duplication and key merges, top-k, reachability
* ``plans``     -- the analyses: weather, fire calls, flights, IoT devices,
  candy counts and bike trips
* ``streaming`` -- Structured Streaming versions of the ingest and the
  incrementally maintained results
"""

__version__ = "0.1.0"
