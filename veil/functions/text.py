"""Text expressions: masking, deleting characters or tokens, word categories.

Every function maps a ``Column`` to a ``Column`` built from Spark's built-in
higher-order functions, so the work stays inside the JVM. Positions are 0-based
and count Unicode code points of the value cast to text, never bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# One regex match per Unicode code point, line breaks included.
_CODE_POINT = "(?s)."


def code_points(c: Column) -> Column:
    """The value as an array of code points; ``''`` gives ``[]`` and NULL gives NULL."""
    return F.regexp_extract_all(c.cast("string"), F.lit(_CODE_POINT), 0)


def regex_literal(text: str) -> str:
    """A Java regex matching ``text`` literally.

    ASCII punctuation is escaped with a backslash; letters, digits and non-ASCII
    characters are literal in Java regex already.
    """
    out = []
    for ch in text:
        if ch.isascii() and not ch.isalnum():
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def replacement_literal(text: str) -> str:
    """A regex replacement inserting ``text`` literally (``$`` and ``\\`` escaped)."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def _position_test(positions: Sequence[int], invert: bool):
    pos = F.array(*[F.lit(int(p)) for p in positions]) if positions else F.array().cast("array<int>")

    def listed(i: Column) -> Column:
        hit = F.array_contains(pos, i)
        return ~hit if invert else hit

    return listed


def mask_positions(c: Column, positions: Sequence[int], invert: bool = False, mask: str = "*") -> Column:
    """Replace the code points at ``positions`` (or, inverted, all others) with ``mask``."""
    listed = _position_test(positions, invert)
    chars = code_points(c)
    return F.array_join(
        F.transform(chars, lambda ch, i: F.when(listed(i), F.lit(mask)).otherwise(ch)), ""
    )


def drop_positions(c: Column, positions: Sequence[int], invert: bool = False) -> Column:
    """Delete the code points at ``positions``; inverted, keep only those."""
    listed = _position_test(positions, invert)
    chars = code_points(c)
    return F.array_join(F.filter(chars, lambda ch, i: ~listed(i)), "")


def drop_tokens(c: Column, separator: str, positions: Sequence[int], invert: bool = False) -> Column:
    """Split on the literal ``separator``, delete tokens at ``positions``, rejoin.

    Empty tokens count, so ``'a--b'`` has three tokens. Inverted, only the listed
    tokens are kept.
    """
    if not separator:
        raise ValueError("separator must be a non-empty string")
    listed = _position_test(positions, invert)
    tokens = F.split(c.cast("string"), regex_literal(separator), -1)
    return F.array_join(F.filter(tokens, lambda t, i: ~listed(i)), separator)


def ordered_rules(rules: Iterable[tuple[str, str]]) -> list[tuple[str, str]]:
    """Rules as an ordered mapping: a repeated source keeps its first place and last target."""
    order: dict[str, str] = {}
    for old, new in rules:
        if old is None or old == "":
            raise ValueError("a rule needs a non-empty source text")
        order[old] = new
    return list(order.items())


def categorize_words(c: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Replace whole words or phrases, rule after rule, on Unicode word boundaries.

    Each rule sees the previous rule's output, matching is case-sensitive, and
    both sides are literal text. The rules are folded over an array, so the
    expression does not grow with their number.
    """
    ordered = [(r"(?U)\b" + regex_literal(old) + r"\b", replacement_literal(new)) for old, new in ordered_rules(rules)]
    out = c.cast("string")
    if not ordered:
        return out
    table = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(r).alias("r")) for p, r in ordered])
    return F.aggregate(table, out, lambda acc, rule: F.regexp_replace(acc, rule["p"], rule["r"]))


# Characters a random replacement string draws from: A-Z, a-z, 0-9.
ALPHANUMERIC = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


def random_alphanumeric(c: Column, seed: Column, key: Sequence[Column], salt: str) -> Column:
    """Seeded random letters and digits, one per code point of the value.

    The character at position ``i`` is drawn from a 64-bit hash of the seed, the
    row key, ``salt`` and ``i``, so the result does not depend on partitioning.
    """
    alphabet = F.lit(ALPHANUMERIC)
    n = len(ALPHANUMERIC)
    return F.array_join(
        F.transform(
            code_points(c),
            lambda ch, i: F.substr(
                alphabet,
                (F.pmod(F.xxhash64(seed, F.lit(salt), *key, i), F.lit(n)) + 1).cast("int"),
                F.lit(1),
            ),
        ),
        "",
    )


def person_key(c: Column) -> Column:
    """A person's number as it is compared: no white space at its ends, case ignored. NULL stays NULL."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
