"""shiftwise: hospital workforce analytics on Apache Spark.

Callouts (requests to cover a shift), staff rosters and small lookup tables go
through bronze, silver and gold tables; the gold tables answer questions about
staffing demand, open shifts and staff workload. Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, so the
same code runs in batch jobs and inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
