"""Structured Streaming pipelines.

Each pipeline takes a streaming DataFrame (or a source folder), an output location and a
checkpoint location -- one checkpoint per query -- and returns the started
``StreamingQuery``.  Sinks are idempotent per micro-batch: a batch that Spark re-runs
after a failure rewrites its own output (``batch_id=<n>`` folders, full-table
overwrites or database transactions keyed by batch id), so restarts neither lose nor
repeat rows.
"""
