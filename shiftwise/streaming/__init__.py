"""Incremental ingestion and streaming tables, on Structured Streaming.

Landed CSV files are read by file-source streams that remember, in their
checkpoints, which files they have taken; each run processes what has landed
(``availableNow``) and stops. Tables downstream are appended by Spark's file
sink (exactly-once through its commit log) or maintained in ``foreachBatch``
writes keyed by batch id, so a retried batch replaces its own output.
"""
