import pytest
from pyspark.sql import functions as F

from fareline.operators import explore as ex


def test_storage_report_match_and_cap(spark):
    # Made-up listing for the test.
    rows = [("trip data/a.csv", 5 * 1048576), ("trip data/b.csv", 0), ("Trip data/c", 1),
            ("logs/x", 10 * 1048576), ("trip data/", 0)]
    df = spark.createDataFrame(rows, "key string, size bigint")
    r = ex.storage_report(df, "trip data", 5).collect()[0]
    assert (r.matched_files, r.matched_bytes, r.all_files, r.all_bytes) == (
        3, 5 * 1048576, 5, 15 * 1048576 + 1)
    r = ex.storage_report(df.limit(0), "x", 0).collect()[0]
    assert (r.matched_files, r.matched_bytes, r.all_files, r.all_bytes) == (0, 0, 0, 0)
