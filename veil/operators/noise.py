"""Counts with random noise, so that they don't tell whether any one person was counted."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veil.functions.columns import as_list, col, replace_column, require_columns
from veil.functions.secrets import secret


def laplace(draw: Column, scale: float) -> Column:
    """A Laplace distributed number with mean 0 from ``draw``, 52 random bits as a whole number."""
    uniform = (draw.cast("double") + 0.5) / float(1 << 52) - 0.5
    return -F.signum(uniform) * F.log(1 - 2 * F.abs(uniform)) * scale


def add_laplace_noise(df: DataFrame, column: str, key: str | Sequence[str], sensitivity: float = 1, epsilon: float = 1) -> DataFrame:
    """Add Laplace noise of scale ``sensitivity / epsilon`` to a column of counts and round to whole numbers.

    ``sensitivity`` is the most that one person changes all counts together. ``key``
    tells the rows apart, each of which gets a noise of its own. The noise follows
    from the key and a random secret that is drawn for this call, never stored and
    not shown in plans, so it can't be worked out or repeated; a task that runs twice
    still adds the same. Publishing the same counts again uses up the protection
    once more. Negative results stay.
    """
    keys = require_columns(df, [column, *as_list(key)])[1:]
    drawn = F.sha2(F.concat_ws("\x1f", secret(df.sparkSession, secrets.token_hex(32)), *[F.coalesce(col(k).cast("string"), F.lit("\x00")) for k in keys]), 256)
    noise = laplace(F.conv(F.left(drawn, F.lit(13)), 16, 10).cast("long"), sensitivity / epsilon)
    return replace_column(df, column, F.round(col(column) + noise).cast("long"))
