"""CSV round trips and the declared-schema check."""

import datetime
import os

import pytest

from veil.sources import tables


def test_read_parquet_rejects_missing_or_retyped_columns(spark, scratch):
    path = os.path.join(scratch, "t.parquet")
    spark.createDataFrame([(1, "x")], "a int, b string").write.parquet(path)
    ok = tables.schema_of("a INT, b STRING")
    assert tables.read_parquet(spark, path, ok).count() == 1
    with pytest.raises(ValueError, match="missing"):
        tables.read_parquet(spark, path, tables.schema_of("a INT, c STRING"))
    with pytest.raises(ValueError, match="differ"):
        tables.read_parquet(spark, path, tables.schema_of("a BIGINT, b STRING"))
    # one of several files has another type
    spark.createDataFrame([("1", "x")], "a string, b string").write.mode("append").parquet(path)
    with pytest.raises(ValueError, match="differ"):
        tables.read_parquet(spark, path, ok)
