"""Trimming and code-decoding expressions.

All of them are plain Catalyst expressions (``CASE``, ``IN``, ``trim``), so
they stay inside whole-stage code generation and constant-fold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salarium.vocab import OTHER_REGION, REGIONS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and NBSP survive."""
    return F.trim(_col(c))


def normalize_code(c: Column | str, upper: bool = True) -> Column:
    """Strip all leading and trailing Unicode white space, optionally upper-case."""
    stripped = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    return F.upper(stripped) if upper else stripped


def decode(c: Column | str, mapping: Mapping, default) -> Column:
    """Map codes to labels; a miss or NULL gives ``default`` (never NULL if it isn't)."""
    return relabel(c, mapping).otherwise(F.lit(default)) if mapping else F.lit(default)


def relabel(c: Column | str, mapping: Mapping):
    """Dictionary lookup as a ``CASE``; a miss or NULL gives NULL.

    Returns a ``CASE WHEN`` column so callers may add ``.otherwise``.
    """
    c = _col(c)
    expr = None
    for key, value in mapping.items():
        cond = c == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def ordinal_encode(c: Column | str, levels: Sequence | Mapping) -> Column:
    """1-based position of ``c`` in ``levels`` (or an explicit code->number map); a miss is NULL."""
    mapping = levels if isinstance(levels, Mapping) else {v: i + 1 for i, v in enumerate(levels)}
    return relabel(c, mapping)


def region_of(c: Column | str, regions: Mapping[str, Sequence[str]] = REGIONS,
              other: str = OTHER_REGION) -> Column:
    """Bucket a country code by membership lists, else ``other`` (NULL included)."""
    c = _col(c)
    expr = None
    for name, codes in regions.items():
        cond = c.isin(list(codes))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(other))
