"""Where reliable checkpoints go.

Clusters name shared storage, reachable by every executor, in
``spark.checkpoint.dir``. Only a single-machine session (``local`` master, such
as a test) may fall back to a private folder; on a cluster an unset folder is
an error, because a machine-local path would not be visible to other
executors.

A checkpoint may hold rows that are still to be de-identified. Jobs that write
their result run under ``removing_checkpoints``, so that no such copy outlives
them.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_written: ContextVar[list[DataFrame] | None] = ContextVar("checkpoints written", default=None)


def _context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:
        # Spark Connect sessions have no SparkContext; the server reads the setting.
        return None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, configured from ``spark.checkpoint.dir`` if needed."""
    sc = _context(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if sc is None:
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to shared storage: ordered numbering and "
                "two-pass statistics write intermediate tables there"
            )
        configured = tempfile.mkdtemp(prefix="veil-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it back with lineage cut.

    Every later use reads the same rows, and a lost executor cannot make a
    recomputation differ from what other branches of the plan already saw.
    """
    checkpoint_dir(df.sparkSession)
    out = df.checkpoint(eager=True)
    written = _written.get()
    if written is not None:
        written.append(out)
    return out


def _remove(checkpointed: DataFrame) -> None:
    """Delete the files behind a DataFrame that ``materialize`` returned."""
    if _context(checkpointed.sparkSession) is None:
        return  # the files belong to the server, which cleans up after its sessions
    sc = checkpointed.sparkSession.sparkContext
    file = checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile()
    if file.isDefined():
        path = sc._jvm.org.apache.hadoop.fs.Path(file.get())
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def removing_checkpoints() -> Iterator[None]:
    """Delete, at the end, what ``materialize`` wrote inside; also a decorator for write jobs.

    This happens after a failure too. DataFrames built inside may read those
    files and can't be used afterwards.
    """
    written: list[DataFrame] = []
    outer = _written.set(written)
    try:
        yield
    finally:
        _written.reset(outer)
        for checkpointed in written:
            _remove(checkpointed)
