"""File readers and writers: text, delimited lines, JSON lines, CSV, Parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_text(spark: SparkSession, path: str, line_sep: str | None = "\n") -> DataFrame:
    """One row (``value``) per line.  ``line_sep='\\n'`` keeps a carriage return in its line."""
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def split_delimited(lines: DataFrame, schema: T.StructType, sep_regex: str, value_col: str = "value",
                    reason_col: str = "reject_reason") -> DataFrame:
    """Split lines on ``sep_regex`` into typed fields by position.

    Short lines and fields that do not cast are not errors: the row gets a
    ``reject_reason`` instead (null for good rows), so callers can route rejects.
    """
    parts = F.split(F.col(value_col), sep_regex, -1)
    cols, problems = [], []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        typed = raw if isinstance(f.dataType, T.StringType) else raw.try_cast(f.dataType)
        cols.append(typed.alias(f.name))
        problems.append(F.when(raw.isNull(), F.lit(f"missing {f.name}")).when(
            raw.isNotNull() & typed.isNull(), F.lit(f"bad {f.name}")))
    return lines.select(*cols, F.coalesce(*problems).alias(reason_col))


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType, sep_regex: str) -> DataFrame:
    """Delimited text lines as typed rows with a ``reject_reason`` column."""
    return split_delimited(scan_text(spark, path), schema, sep_regex)


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines; pass a schema in production to skip the inference pass."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",",
             header: bool = True) -> DataFrame:
    """CSV with a header; without a schema every column is read as text.

    Values may hold line breaks, so a file is read by one task: keep the files moderate.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("escape", '"').option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", sep: str = ",") -> None:
    """CSV with a header line.  The default mode fails when ``path`` exists.

    Quotes are escaped by doubling and outer spaces are kept, so text reads back unchanged.
    Floating-point numbers are written without an exponent where 38 digits suffice.
    """
    numbers = {f.name: _plain_number(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)}
    writer = df.withColumns(numbers).write.mode(mode).option("header", True).option("sep", sep).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def _plain_number(value: Column) -> Column:
    text = value.cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0*$", "$1")
    return F.when(text.contains("E"), F.coalesce(digits, text)).otherwise(text)


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One line per row of a single string column; one file per partition."""
    if len(df.columns) != 1:
        raise ValueError("write_text needs exactly one string column")
    df.write.mode(mode).text(path)


def write_lines(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Format every row as ``sep``-joined text and write it as text files."""
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns]).alias("value")
    df.select(line).write.mode(mode).text(path)


def parquet_roundtrip(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and read it back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
