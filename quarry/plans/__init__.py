"""End-to-end batch jobs.  Each module holds the jobs of one data domain.

Every job is a function from input DataFrames to a result DataFrame; the ``*_job``
functions take ``(spark, data_dir)``, read the named Parquet tables of ``data_dir`` and
return the result.  ``*_SQL`` constants state the same result in plain SQL over the raw
tables (used by the test-suite against DuckDB).
"""
