"""Hold arriving lines back until enough people share their class.

A diagnosis that only a few people of a department have gives them away, and in
a stream every diagnosis starts out with few. ``start_release_when_shared`` keeps
the lines of such a class until it covers ``k`` people, then releases them all,
and later ones at once.

Each micro-batch leaves a state behind: the lines still held, and for every
class the people seen so far (as digests, at most ``k``) or that it is open. The
state is written under a new name and counts once its last part is complete;
only then do the released lines move to the output, in one step. A batch that
Spark repeats after a stop finds its own state and just finishes that step, so
no line is lost or released twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veil.functions.columns import col, null_safe_on, require_columns
from veil.functions.text import person_key
from veil.streaming.diagnoses import _trigger, read_arriving

HELD_COLUMNS = ("dx_id", "mcdp_cd", "scin_cd", "mdcr_dt")


class _Folders:
    """The states below a folder, and the output that they lead to."""

    def __init__(self, spark: SparkSession, state: str, output: str):
        self.state, self.output, self.path = state, output, spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.files = self.path(state).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def complete(self, batches: str = "*") -> list[str]:
        """Names of the complete states, oldest first."""
        found = self.files.globStatus(self.path(f"{self.state}/{batches}-*/classes/_SUCCESS")) or []
        return sorted(f.getPath().getParent().getParent().getName() for f in found)

    def publish(self, name: str) -> None:
        """Move the lines that a state released to the output, unless they are there."""
        source, target = self.path(f"{self.state}/{name}/released"), self.path(f"{self.output}/batch={name}")
        if self.files.exists(source):
            self.files.mkdirs(self.path(self.output))
            if not self.files.rename(source, target):
                raise RuntimeError(f"could not move {source} to {target}")

    def remove(self, name: str) -> None:
        self.files.delete(self.path(f"{self.state}/{name}"), True)


def seen_classes(lines: DataFrame, before: DataFrame | None, classes: Sequence[str], k: int) -> DataFrame:
    """One row per class: whether it is ``open``, and else the ``people`` seen in it so far.

    ``lines`` has a ``person`` column; at most ``k`` people per class leave a task.
    """
    keys = [col(c) for c in classes]
    people = lines.where(F.col("person").isNotNull()).select(*keys, "person").distinct()
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("person"))
    people = people.withColumn("rank", rank).where(F.col("rank") <= k).select(*keys, "person", F.lit(False).alias("open"))
    if before is not None:
        people = people.unionByName(before.select(*keys, F.explode_outer("people").alias("person"), "open"))
    found = people.groupBy(*keys).agg(F.max("open").alias("open"), F.collect_set("person").alias("people"))
    is_open = F.col("open") | (F.size("people") >= k)
    return found.select(*keys, is_open.alias("open"), F.when(~is_open, F.col("people")).otherwise(F.array().cast("array<string>")).alias("people"))


def start_release_when_shared(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    k: int = 5,
    classes: Sequence[str] = ("mcdp_cd", "scin_cd"),
    person: str = "ptno",
    columns: Sequence[str] = HELD_COLUMNS,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start releasing lines from ``source`` to the Parquet folder ``output`` once ``k`` people share their class.

    A class is the lines with equal values in ``classes``, which must be among the released
    ``columns``. Numbers in ``person`` that differ in case or outer white space are
    one person, NULL is nobody. Progress and held lines live in ``checkpoint``; read
    the output with ``read_released``.
    """
    lines = read_arriving(spark, source, max_files_per_trigger)
    require_columns(lines, [person, *columns])
    if not set(classes) <= set(columns):
        raise ValueError("the classes must be among the released columns")
    folders, made = _Folders(spark, f"{checkpoint}/held", output), []
    keys = [f"__class_{i}" for i in range(len(classes))]

    def release(batch: DataFrame, number: int) -> None:
        done = folders.complete(f"{number:012d}")
        if not done:
            # The stream's own session has this off; a class with very many lines needs it.
            session = batch.sparkSession
            session.conf.set("spark.sql.adaptive.enabled", True)
            earlier = [name for name in folders.complete() if name < f"{number:012d}"]
            state = session.read.parquet(f"{folders.state}/{earlier[-1]}/classes") if earlier else None
            now = seen_classes(batch, state, classes, k).persist()
            rows = batch.drop("person")
            if earlier:
                rows = rows.unionByName(session.read.parquet(f"{folders.state}/{earlier[-1]}/lines"))
            shared = now.select(*[col(c).alias(key) for c, key in zip(classes, keys)], "open")
            marked = rows.join(shared, null_safe_on(classes, keys), "left").drop(*keys).withColumn("open", F.coalesce("open", F.lit(False))).persist()
            done = [f"{number:012d}-{uuid.uuid4().hex}"]
            for part, of in (("released", marked.where("open").drop("open")), ("lines", marked.where("not open").drop("open")), ("classes", now)):
                of.write.parquet(f"{folders.state}/{done[0]}/{part}")
            marked.unpersist()
            now.unpersist()
            made.append(done[0])
        folders.publish(done[0])
        while len(made) > 1:
            folders.remove(made.pop(0))

    token = F.sha2(person_key(col(person)), 256).alias("person")
    writer = lines.select(*[col(c) for c in columns], token).writeStream.option("checkpointLocation", f"{checkpoint}/stream")
    return _trigger(writer.foreachBatch(release), available_now, interval).start()


def read_released(spark: SparkSession, output: str) -> DataFrame:
    """All lines released so far."""
    return spark.read.parquet(output).drop("batch")
