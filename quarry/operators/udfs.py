"""User functions callable from SQL, and batch-wise functions over partitions.

Preferred order: a SQL function (``CREATE TEMPORARY FUNCTION ... RETURN``) that Spark
inlines into its own expressions; then an Arrow-batched pandas UDF.  Row-at-a-time
Python UDFs are not used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def register_code_point_length(spark: SparkSession, name: str = "name_length") -> None:
    """Register ``name(s)``: number of Unicode code points of ``s``; null gives null.

    Spark's ``char_length`` counts code points (an emoji counts once), and a SQL
    function body is inlined into the calling query, so no Python runs per row.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN char_length(s)")


def register_pandas_length(spark: SparkSession, name: str = "py_name_length") -> None:
    """The same length function as an Arrow-batched pandas UDF (Python code path)."""

    @F.pandas_udf("int")
    def code_points(s: pd.Series) -> pd.Series:
        return s.str.len().astype("Int32")

    spark.udf.register(name, code_points)


def register_band_function(spark: SparkSession, name: str = "salary_band", high: float = 3000.0,
                           mid: float = 1500.0) -> None:
    """Register ``name(sal)``: 'A' above ``high``, 'B' above ``mid``, else 'C' (null too)."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(sal DOUBLE) RETURNS STRING RETURN "
        f"CASE WHEN sal > {float(high)} THEN 'A' WHEN sal > {float(mid)} THEN 'B' ELSE 'C' END"
    )


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema) -> DataFrame:
    """Apply ``fn`` to each Arrow record batch of each partition (``mapPartitions`` style)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield fn(b)

    return df.mapInArrow(run, schema)
