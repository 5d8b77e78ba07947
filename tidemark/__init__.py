"""tidemark: event-stream and device time-series analytics on Spark.

The package is a set of DataFrame -> DataFrame functions:

* ``sources``    decoders for archived topics, CSV feeds, JSON lines, binary frames
                 and device ingest requests;
* ``functions``  Column-level helpers (time handling, labels, collections, SQL functions);
* ``operators``  relational, keyed, windowed and time-series operators;
* ``sinks``      idempotent keyed logs, position-bound inserts, quarantine tables;
* ``streaming``  Structured Streaming forms of the jobs with checkpointed restarts;
* ``plans``      named jobs over a folder of tables, each ``(spark, base_dir) -> DataFrame``.
"""

__all__ = ["session"]
