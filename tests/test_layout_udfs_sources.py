"""Layout, user functions, files, catalog tables and JDBC."""

import os
import uuid

import pyarrow as pa
import pytest
from pyspark.sql import types as T
from quarry.operators.udfs import map_batches, register_band_function, register_code_point_length, register_pandas_length
from quarry.sources.catalog import ensure_table, insert_into_table, replace_partitions, sql_over_global_view
from quarry.sources.files import parquet_roundtrip, scan_csv, scan_delimited, scan_json, write_csv, write_text


def test_length_functions_count_code_points(spark):
    register_code_point_length(spark, "cp_len")
    register_pandas_length(spark, "py_cp_len")
    # made-up names for the test, one with an emoji
    rows = spark.sql("SELECT s, cp_len(s) AS a, py_cp_len(s) AS b FROM VALUES ('ADAMS'), ('Zoë😀'), (NULL) AS t(s)").collect()
    assert {r["s"]: (r["a"], r["b"]) for r in rows} == {"ADAMS": (5, 5), "Zoë😀": (4, 4), None: (None, None)}


def test_band_function_matches_expression(spark):
    register_band_function(spark, "band_t")
    got = spark.sql("SELECT band_t(s) b FROM VALUES (3000.01), (3000.0), (1500.5), (1500.0), (NULL) AS t(s)").collect()
    assert [r["b"] for r in got] == ["A", "B", "B", "C", "C"]


def test_map_batches(spark):
    df = spark.range(10)

    def double(batch):
        return pa.RecordBatch.from_arrays([pa.compute.multiply(batch.column(0), 2)], names=["id2"])

    out = map_batches(df, double, "id2 long")
    assert sorted(r[0] for r in out.collect()) == [2 * i for i in range(10)]


def test_csv_round_trip_with_quotes_and_commas(spark, tmp_out):
    # made-up names containing the CSV delimiter and quote characters
    df = spark.createDataFrame([(1, 'SMITH, "JR"', None, 800.5), (2, "O'NEIL", 7, None)],
                               "id long, name string, mgr long, sal double")
    path = os.path.join(tmp_out, "csv")
    write_csv(df, path)
    back = scan_csv(spark, path)
    assert back.columns == ["id", "name", "mgr", "sal"]
    assert sorted(tuple(r) for r in back.collect()) == [("1", 'SMITH, "JR"', None, "800.5"), ("2", "O'NEIL", "7", None)]
    with pytest.raises(Exception):
        write_csv(df, path)


def test_delimited_rejects_short_and_bad_lines(spark, tmp_out):
    path = os.path.join(tmp_out, "lines")
    write_text(spark.createDataFrame([("a\t1",), ("b",), ("c\tx",), ("d\t2\textra",)], "value string"), path)
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.IntegerType())])
    got = {r["k"]: (r["n"], r["reject_reason"]) for r in scan_delimited(spark, path, schema, "\t").collect()}
    assert got == {"a": (1, None), "b": (None, "missing n"), "c": (None, "bad n"), "d": (2, None)}


def test_json_and_parquet_round_trip(spark, tmp_out):
    df = spark.createDataFrame([(1, "x", None), (2, None, 2.5)], "id long, s string, d double")
    path = os.path.join(tmp_out, "j")
    df.write.json(path)
    assert sorted(tuple(r) for r in scan_json(spark, path, df.schema).collect()) == sorted(tuple(r) for r in df.collect())
    back = parquet_roundtrip(df, os.path.join(tmp_out, "p"))
    assert back.schema == df.schema and back.count() == 2


def test_catalog_insert_by_name_and_partition_replace(spark, tmp_out):
    name = f"t_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([("2024-03-01", 1, "a"), ("2024-03-02", 2, "b")], "day string, n int, s string")
    ensure_table(spark, name, df.schema, ["day"], os.path.join(tmp_out, name))
    insert_into_table(df.select("s", "day", "n"), name)
    replace_partitions(df.where("day = '2024-03-01'"), name)
    replace_partitions(df.where("day = '2024-03-01'"), name)
    assert sorted((r["day"], r["n"]) for r in spark.table(name).collect()) == [("2024-03-01", 1), ("2024-03-02", 2)]


def test_global_view_visible_from_new_session(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert sql_over_global_view(spark, df, "gv_test", "SELECT sum(x) FROM {view}").first()[0] == 3
    assert spark.newSession().sql("SELECT count(*) FROM global_temp.gv_test").first()[0] == 2
