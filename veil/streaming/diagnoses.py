"""Streaming de-identification of diagnosis extracts as files arrive.

Structured Streaming jobs over a folder that receives Parquet extract
files, both read with the declared diagnosis schema:

* ``start_pseudonymized_lines`` maps every arriving line to a pseudonymous
  record (salted SHA-256 patient token) and appends it to a Parquet folder.
  The file sink and the checkpoint together write each input row exactly once,
  across stops and restarts.
* ``start_class_counts`` keeps the size of every quasi-identifier class and its
  k verdict current. Counts live in Spark's checkpointed state store, so a
  restart neither loses nor double-counts lines; after every micro-batch a new
  version of the class table is published from that state.
* ``start_monthly_class_counts`` publishes class sizes per month of care once
  lines of that month are hardly to be expected any more. A line that arrives
  even later still counts: the next version holds the corrected size.

Published tables are kept in versions, each in its own folder. Readers use
``read_published``, which picks the newest complete one, so they never see a
missing or half-written table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veil.functions import crypto
from veil.functions.columns import col, require_columns
from veil.sources.tables import DIAGNOSES

# Columns carried into the pseudonymous feed; names and notes are left out.
FEED_COLUMNS = ("dx_id", "ptno", "mdrp_no", "mcdp_cd", "scin_cd", "mdcr_dt")
CLASS_COLUMNS = ("mcdp_cd", "codv_cd")


def read_arriving(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files that appear in ``source``, with the declared schema."""
    reader = spark.readStream.schema(DIAGNOSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def pseudonymized_lines(lines: DataFrame, salt) -> DataFrame:
    """Each line with ``ptno`` replaced by the hex SHA-256 of salt + ptno + salt, as stored.

    No trimming or case folding: variants of a patient number give different
    tokens. NULL stays NULL. Works on batch and streaming DataFrames alike.
    """
    require_columns(lines, FEED_COLUMNS)
    token = crypto.digest(crypto.salted_text(col("ptno"), salt, "SHA256"), "SHA256", "hex")
    return lines.select(*[token.alias(c) if c == "ptno" else col(c) for c in FEED_COLUMNS])


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_pseudonymized_lines(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    salt,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending pseudonymized lines from ``source`` to the Parquet folder ``output``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it polls every ``interval``. Progress lives in ``checkpoint``.
    """
    feed = pseudonymized_lines(read_arriving(spark, source, max_files_per_trigger), salt)
    writer = (
        feed.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def class_counts(lines: DataFrame, qi: Sequence[str] = CLASS_COLUMNS) -> DataFrame:
    """Lines per quasi-identifier class, repeated lines each counted."""
    require_columns(lines, qi)
    return lines.groupBy(*[col(q) for q in qi]).agg(F.count(F.lit(1)).alias("line_count"))


def with_k_verdict(counts: DataFrame, k: int) -> DataFrame:
    return counts.withColumn("k_anonymity", (F.col("line_count") >= k).cast("int"))


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The complete version of a published table that was finished last.

    Batch numbers don't decide: they start again at 0 with a new stream checkpoint.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/version=*/_SUCCESS")
    done = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    versions = [(status.getModificationTime(), status.getPath().getParent().toString()) for status in done or []]
    if not versions:
        raise ValueError(f"nothing has been published at {table!r} yet")
    return spark.read.parquet(max(versions)[1])


def _start_publishing(
    counts: DataFrame, finish: Callable[[DataFrame], DataFrame], table: str, checkpoint: str, available_now: bool, interval: str | None
) -> StreamingQuery:
    """After every micro-batch, write what ``finish`` makes of all counts so far as a new version."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.parquet(f"{table}/version={batch_id:012d}-{uuid.uuid4().hex}")

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now, interval).start()


def start_class_counts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    k: int = 5,
    qi: Sequence[str] = CLASS_COLUMNS,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping class sizes and k verdicts of the lines in ``source`` current in ``table``.

    The class table is small next to the lines (one row per class); each
    version holds all of it. Read it with ``read_published``.
    """
    counts = class_counts(read_arriving(spark, source, max_files_per_trigger), qi)
    return _start_publishing(counts, lambda batch: with_k_verdict(batch, k), table, checkpoint, available_now, interval)


# Lines are hardly ever loaded later than this after care.
DEFAULT_LATENESS = "430 days"


def settled_months(counts: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """The counts of months that ended at least ``lateness`` before the newest month's end.

    Lines without a care time belong to no month.
    """
    month_end = F.add_months(F.col("care_month"), 1).cast("timestamp_ntz")
    newest = F.max(month_end).over(Window.partitionBy())  # over one row per month and class
    return counts.withColumn("__newest", newest).where(month_end <= F.col("__newest") - F.expr(f"INTERVAL {lateness}")).drop("__newest")


def start_monthly_class_counts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    k: int = 5,
    lateness: str = DEFAULT_LATENESS,
    qi: Sequence[str] = CLASS_COLUMNS,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start publishing class sizes and k verdicts of all settled care months in ``table``.

    No line is dropped: months that aren't settled stay in the stream's state,
    and a line that comes after its month was published corrects the size in the
    next version. Read the table with ``read_published``.
    """
    lines = read_arriving(spark, source, max_files_per_trigger)
    require_columns(lines, ["mdcr_dt", *qi])
    month = F.trunc(col("mdcr_dt").cast("date"), "month").alias("care_month")
    counts = lines.groupBy(month, *[col(q) for q in qi]).agg(F.count(F.lit(1)).alias("line_count"))
    return _start_publishing(counts, lambda batch: with_k_verdict(settled_months(batch, lateness), k), table, checkpoint, available_now, interval)


def run_until_done(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError("streaming query did not finish in time")
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
