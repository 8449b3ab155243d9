"""tidemark: keyed event-stream analytics on Spark SQL and Structured Streaming.

The library is a set of plain functions over DataFrames:

* ``tidemark.sources``   - readers for tables, text files, message topics, databases,
  change feeds and wide-column cell exports;
* ``tidemark.functions`` - column expressions (line parsers, time conversions, text forms);
* ``tidemark.operators`` - DataFrame -> DataFrame operators (rankings, windows, running
  aggregates, login patterns, change logs, caller-defined window functions);
* ``tidemark.sinks``     - writers for files, topics, databases, key-value hashes and
  wide-column mirrors, all idempotent under retries;
* ``tidemark.streaming`` - the same jobs as Structured Streaming queries with checkpoints;
* ``tidemark.plans``     - the named jobs, each a function ``(spark, root) -> DataFrame``
  reading the input tables of a folder.
"""

__version__ = "0.1.0"
