"""fareline: a Spark-native refinery for monthly taxi trip records.

Raw trip records arrive as pages of an HTTP API or as landed JSON batches.
fareline turns them into typed, deduplicated and validated silver tables,
three gold aggregates and a quality gate, all as Spark DataFrame jobs that
scale with the cluster.

Packages:

* ``fareline.functions`` - Column expressions (parsing, derived fields, rules).
* ``fareline.operators`` - DataFrame -> DataFrame building blocks.
* ``fareline.sources``   - readers and writers for raw batches, API logs,
  the zone lookup and the published tables.
* ``fareline.plans``     - the refinement job and the reports built on it.
* ``fareline.streaming`` - Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
