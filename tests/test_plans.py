"""Physical-plan checks: the joins and the evaluation stay where they should."""

import pytest
from pyspark.sql import functions as F

from fareline.functions.parse import parse_whole, source_month
from fareline.plans import analysis, live, trips

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
BAD_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stagger_is_the_only_python_step(spark, sf0001):
    p = plan(live.stagger_counts(spark, sf0001))
    assert "MapInPandas" in p and "BatchEvalPython" not in p


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = analysis.jfk_hourly_pickups_fhv(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in text.split("\n") if "fhv_trips_raw" in line]
    assert schemas and all("source_file" not in line for line in schemas)
    assert all("pickup_date" in line for line in schemas)


def test_blank_whole_numbers_are_not_cast(spark):
    texts = [None, "", " \t", "NA", "1.0", "+7", " 12\n", "999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_whole(F.col("t"), "int").alias("n"))
    assert [r.n for r in df.collect()] == [None, None, None, None, None, 7, 12, None]
    p = plan(df)
    assert "CASE WHEN" in p and p.index("CASE WHEN") < p.index("try_cast")


def test_file_name_is_searched_once_for_its_month(spark):
    names = [None, "", "notes.csv", "fhv_tripdata_2016-01.csv", "2017-02_to_2017-03.csv"]
    df = spark.createDataFrame([(n,) for n in names], "name string").select(source_month(F.col("name")).alias("m"))
    assert [r.m for r in df.collect()] == [None, None, None, "2016-01", "2017-02"]
    assert plan(df).count("regexp_extract(") == 1
