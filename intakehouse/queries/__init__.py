"""Entry points for every job and report, each taking a Spark session and a data directory.

The directory is read-only and holds one ``<name>.parquet`` per input; see ``inputs`` for the names.
Jobs that write use an isolated warehouse in shared scratch space and return the written data.
``sql`` provides equivalent plain SQL queries that the tests use to verify the results.
"""
