"""Applying an ordered list of techniques to one table.

A release is a sequence of steps, each a function ``DataFrame -> DataFrame``
(typically an operator with its arguments bound), folded with
``DataFrame.transform``. Steps that need a statistic read their input again, so
a long chain can grow its plan at every step; ``checkpoint_every`` cuts the
lineage with a reliable checkpoint in the folder named by the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from veil.sources.checkpoints import materialize

Step = Callable[[DataFrame], DataFrame]


def release_pipeline(
    df: DataFrame,
    steps: Sequence[Step],
    checkpoint_every: int | None = None,
    checkpoint_after: Sequence[int] = (),
) -> DataFrame:
    """Apply ``steps`` in order, cutting lineage every ``checkpoint_every`` steps
    and after each (1-based) step number in ``checkpoint_after``.

    Cut before a step that reads its input several times (a seeded shuffle
    reads it four times), so the earlier steps run once.
    """
    if checkpoint_every is not None and checkpoint_every < 1:
        raise ValueError("checkpoint_every must be positive")
    out = df
    for i, step in enumerate(steps, start=1):
        out = out.transform(step)
        due = (checkpoint_every and i % checkpoint_every == 0) or i in checkpoint_after
        if due and i < len(steps):
            out = materialize(out)
    return out
