"""Numeric expressions: rounding at a digit, interval labels, constant arithmetic."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUND_DIRECTIONS = ("nearest", "up", "down")
OPERATIONS = ("+", "-", "*", "/", "%")


def round_at(c: Column, digit: int, direction: str, integral: bool) -> Column:
    """Round at ``digit`` decimal places (-1 means tens).

    ``nearest`` rounds halves away from zero, ``up`` toward plus infinity and
    ``down`` toward minus infinity. Integer input gives ``bigint`` and other input
    ``double``, whatever the direction.
    """
    digit = int(digit)
    if direction == "nearest":
        out = F.round(c, digit)
    elif direction == "up":
        out = F.ceil(c, digit)
    elif direction == "down":
        out = F.floor(c, digit)
    else:
        raise ValueError(f"direction must be one of {ROUND_DIRECTIONS}, got {direction!r}")
    return out.cast("bigint" if integral else "double")


def number_text(x: float | int) -> str:
    """A bound as label text: integers without decimals."""
    if isinstance(x, float) and x.is_integer():
        return str(int(x))
    return str(x)


def fixed_width_label(c: Column, minimum, maximum, step) -> Column:
    """``'<min'``, ``'>=max'`` or ``'[a~b)'`` with ``a = min + floor((v - min) / step) * step``.

    The last interval is not clipped to the maximum, so min 20, max 65 and step
    10 label 64 as ``[60~70)``. NULL stays NULL.
    """
    if step is None or step <= 0:
        raise ValueError("step must be positive")
    if maximum < minimum:
        raise ValueError("maximum must not be below minimum")
    integral = all(float(x).is_integer() for x in (minimum, maximum, step))
    if integral:
        lo, st = int(minimum), int(step)
        a = F.lit(lo) + F.floor((c - F.lit(lo)) / F.lit(st)).cast("bigint") * F.lit(st)
        b = a + F.lit(st)
        a_text, b_text = a.cast("string"), b.cast("string")
    else:
        a = F.lit(float(minimum)) + F.floor((c - F.lit(float(minimum))) / F.lit(float(step))) * F.lit(float(step))
        b = a + F.lit(float(step))
        a_text, b_text = a.cast("string"), b.cast("string")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c < F.lit(minimum), F.lit("<" + number_text(minimum)))
        .when(c >= F.lit(maximum), F.lit(">=" + number_text(maximum)))
        .otherwise(F.concat(F.lit("["), a_text, F.lit("~"), b_text, F.lit(")")))
    )


def interval_label(c: Column, intervals: Sequence[tuple], fallback=None) -> Column:
    """Label of the first ``[low, high)`` containing the value.

    A bound may be infinite. An unmatched value gets ``fallback``, or, when no
    fallback is given, its own text. NULL stays NULL.
    """
    if not intervals:
        raise ValueError("at least one interval is needed")
    out = F.when(c.isNull(), F.lit(None).cast("string"))
    for low, high, label in intervals:
        cond = F.lit(True)
        if low is not None and not (isinstance(low, float) and math.isinf(low) and low < 0):
            cond = cond & (c >= F.lit(low))
        if high is not None and not (isinstance(high, float) and math.isinf(high) and high > 0):
            cond = cond & (c < F.lit(high))
        out = out.when(cond, F.lit(str(label)))
    return out.otherwise(F.lit(fallback).cast("string") if fallback is not None else c.cast("string"))


def apply_constant(c: Column, operation: str, value, integral: bool) -> Column:
    """``c op value`` with overflow and division by zero giving NULL.

    Integer input is widened to ``bigint`` first, so ``+``, ``-``, ``*`` and ``%``
    keep an integer type; ``/`` gives a double.
    """
    x = c.cast("bigint") if integral else c.cast("double")
    v = F.lit(value)
    if operation == "+":
        return F.try_add(x, v)
    if operation == "-":
        return F.try_subtract(x, v)
    if operation == "*":
        return F.try_multiply(x, v)
    if operation == "/":
        return F.try_divide(x, v)
    if operation == "%":
        return F.try_mod(x, v)
    raise ValueError(f"operation must be one of {OPERATIONS}, got {operation!r}")
