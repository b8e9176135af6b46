"""What the columns of a table hold: the first look before deciding what to treat."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType

from veil.functions.columns import col

#: Numbers and addresses that name a person, wherever they stand in a text. ASCII letters and digits only.
IDENTIFIERS = {
    "mobile_count": r"(?<![0-9])010[-_ ]?[0-9]{4}[-_ ]?[0-9]{4}(?![0-9])",
    "email_count": r"[A-Za-z0-9._-]@[A-Za-z0-9]+\.[A-Za-z0-9]",
    "resident_count": r"(?<![0-9])[0-9]{6}-[0-9]{7}(?![0-9])",
}


def profile_columns(df: DataFrame, patterns: Mapping[str, str] = IDENTIFIERS) -> DataFrame:
    """One row per column: ``row_count``, ``null_count``, exact ``distinct_count`` and rows per pattern.

    The table is read once. Each task first counts the different values of its
    rows, so that common values leave it once; patterns are then looked for in
    different values only. They apply to text columns and count 0 elsewhere.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    # Adding 0 makes -0.0 the same as 0.0.
    value = {f.name: (col(f.name) + F.lit(0) if isinstance(f.dataType, FractionalType) else col(f.name)).cast("string") for f in df.schema.fields}
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), v.alias("value")) for c, v in value.items()])).alias("c"))
    counts = cells.groupBy("c.column_name", "c.value").agg(F.count("*").alias("n"))
    # Every column appears, also if there are no rows.
    listed = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], counts.schema)
    found = [F.when(F.col("column_name").isin(text) & F.col("value").rlike(pattern), F.col("n")).otherwise(0) for pattern in patterns.values()]
    return counts.union(listed).groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        *[F.sum(f).alias(name) for f, name in zip(found, patterns)],
    )
