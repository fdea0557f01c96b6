"""Rounding, labelling and rescaling expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_label(c: Column | str) -> Column:
    """Integer (or whole-valued double) as decimal text without a fraction."""
    return _col(c).cast("long").cast("string")


def round_half_up(c: Column | str, digits: int = 0) -> Column:
    """SQL rounding: halves away from zero."""
    return F.round(_col(c), digits)


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Round the stored double to ``digits`` places, ties to even.

    Scales, applies ``rint`` and scales back, so 0.575 (stored just below
    0.575) becomes 0.57, the way NumPy rounds.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def format_value(c: Column | str, digits: int = 0, prefix: str = "", suffix: str = "") -> Column:
    """Number with comma thousands separators, e.g. ``$153,051`` or ``1,234 jobs``.

    ``format_number`` rounds half to even on the stored double.
    """
    return F.concat(F.lit(prefix), F.format_number(_col(c), digits), F.lit(suffix))


def concat_label(*parts: Column | str) -> Column:
    """Concatenate label parts; plain strings are literals.  NULL anywhere gives NULL."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def rescale(c: Column | str, offset: float = 0.0, gain: float = 1.0,
            lo: float | None = None, hi: float | None = None) -> Column:
    """``offset + gain * c``, clamped to ``[lo, hi]``; NULL stays NULL."""
    c = _col(c)
    out = F.lit(offset) + F.lit(gain) * c
    if lo is not None:
        out = F.greatest(out, F.lit(lo))
    if hi is not None:
        out = F.least(out, F.lit(hi))
    return F.when(c.isNotNull(), out)
