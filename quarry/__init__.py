"""quarry: batch and streaming analytics jobs expressed as Spark DataFrame plans.

Sub-packages:

* ``sources``   -- readers and writers for files, catalog tables and JDBC databases.
* ``functions`` -- column-expression builders (parsers for logs, times, JSON, salaries, text).
* ``operators`` -- reusable DataFrame -> DataFrame operators (joins, aggregates, windows,
                   ordering, sampling, layout, user functions).
* ``plans``     -- end-to-end batch jobs for ad logs, web logs, telecom, HR, job boards,
                   movies, usage and text corpora.
* ``streaming`` -- Structured Streaming pipelines with checkpoints and idempotent sinks.
"""

__version__ = "0.1.0"
