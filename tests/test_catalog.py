"""Table and view lifecycle, including the two sample jobs: three rows counted through a
view, and one row written to and read back from a Parquet table."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pollwise.operators import catalog as C


def test_view_count_and_drop(spark):
    df = C.from_rows(spark, [(10, "north"), (20, "east"), (30, None)], ["stop", "line"])
    assert dict(df.dtypes) == {"stop": "bigint", "line": "string"}
    C.register_view(df, "sample_view")
    counted = C.run_sql(spark, "SELECT COUNT(*) AS c FROM sample_view")
    assert C.drop_view(spark, "sample_view") is True
    assert counted.first()["c"] == 3
    assert C.drop_view(spark, "sample_view") is False


def test_parquet_table_roundtrip(spark):
    db = C.use_database(spark)
    name = f"{db}.sample_table"
    C.drop_table(spark, name, if_exists=True)
    C.create_table(spark, name, "id INT, txt STRING")
    with pytest.raises(AnalysisException):
        C.create_table(spark, name, "id INT, txt STRING")
    C.insert_into(C.from_rows(spark, [(1, "hello")], ["a", "b"]), name)
    rows = C.scan_table(spark, name).collect()
    assert [(r.id, r.txt) for r in rows] == [(1, "hello")]
    C.drop_table(spark, name)
    assert not C.table_exists(spark, name)
    with pytest.raises(AnalysisException):
        C.drop_table(spark, name)


def test_insert_matches_by_position_and_keeps_duplicates(spark):
    name = f"{C.use_database(spark)}.positional"
    C.create_table(spark, name, "id BIGINT, txt STRING", replace=True)
    rows = C.from_rows(spark, [("x", 5), ("x", 5)], "label string, n bigint").select("n", "label")
    C.insert_into(rows, name)
    C.insert_into(rows, name)
    got = sorted((r.id, r.txt) for r in C.scan_table(spark, name).collect())
    assert got == [(5, "x")] * 4


def test_count_of_empty_input_is_zero(spark):
    empty = spark.createDataFrame([], "a bigint")
    assert C.count_rows(empty).first()["c"] == 0


def test_parameters_are_bound_not_pasted(spark):
    df = C.from_rows(spark, [("a'b", 1), ("c", 2)], ["k", "v"])
    C.register_view(df, "bound_view")
    got = C.run_sql(spark, "SELECT v FROM bound_view WHERE k = :k", {"k": "a'b"}).collect()
    assert [r.v for r in got] == [1]


def test_preview_is_ordered_top_n(spark):
    df = spark.range(100).select((99 - F.col("id")).alias("x"))
    assert [r.x for r in C.preview(df, 3, order_by=["x"]).collect()] == [0, 1, 2]


def test_roundtrip_result_outlives_the_table(spark, tmp_path):
    from pollwise.plans.tables import hive_table_roundtrip
    import support

    folder = support.data_dir("sf0.001")
    result = hive_table_roundtrip(spark, folder)
    assert not C.table_exists(spark, f"{C.use_database(spark)}.poll_roundtrip")
    assert result.count() == spark.read.parquet(f"{folder}/session_polls.parquet").count()
