"""Streaming jobs that update results incrementally as data arrives.

Hospital records can arrive weeks or months late and must still be processed, so watermarks cannot be used
and a state store would grow without bound. These jobs therefore keep their state in versioned Parquet
tables, one version per micro-batch, and replaying a batch after a restart is idempotent.
"""
