"""ledgerlane: audited, deduplicating file ingestion on Spark.

A landing directory is fingerprinted, every file is judged against an
append-only ledger and the destination directory, accepted files are moved,
each decision is logged, and the destination is converted into partitioned
Parquet under a declared schema.  Every step is a DataFrame operator, so the
work runs on Spark's executors and scales with the cluster.

Sub-packages:

* ``functions``  column expressions (stems, checksums, outcome texts, dates)
* ``sources``    table, ledger, landing-file and CSV-record readers
* ``operators``  decisions, ledger audits, content and record reports
* ``plans``      whole jobs: ingest, convert, replay, the run entry point
* ``streaming``  the ingest and conversion as Structured Streaming queries
"""

__version__ = "0.1.0"
