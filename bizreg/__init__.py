"""Business-registry analytics on Spark.

The package lands paged registry data as checksummed batches, compacts and
loads them idempotently into an insert-only RAW table, refines RAW into
typed (bronze), deduplicated (silver) and star-schema (gold) tables with
full or incremental refresh, checks data quality, and answers the search
and dashboard queries, all as DataFrame jobs.

Layout:

* ``functions``  column expressions (casts, keys, dates, text rules)
* ``operators``  DataFrame -> DataFrame steps (model, search, analytics,
  audit, compaction planning, load planning, quality, incremental merge)
* ``sources``    readers and writers of landed files
* ``plans``      jobs that compose operators and write tables
* ``streaming``  Structured Streaming versions of the landing and refresh jobs
"""

__version__ = "0.1.0"
