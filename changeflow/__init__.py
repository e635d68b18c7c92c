"""changeflow: change-data-capture ingestion on Spark.

Turns database change feeds into queryable tables with DataFrame operators
that serve both batch backfills and Structured Streaming:

* ``functions``  column expressions (JSON envelopes, lenient binding, tokens)
* ``sources``    topic logs (batch and stream), stored tables, JDBC
* ``operators``  envelope parsing, routing rules, binding, latest-row-per-key,
                 stream progress, audits, area hierarchy, document search
* ``sinks``      topic files, keyed tables with replay-safe upserts, the
                 offset ledger, JSON exports
* ``streaming``  the splitter and dimension jobs as checkpointed streams
* ``plans``      ready-made jobs that take a folder of input tables
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
