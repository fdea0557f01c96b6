"""Projections, filters and sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, aliases: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Select columns, renaming ``{source: target}`` pairs."""
    if isinstance(aliases, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in aliases.items()])
    return df.select(*aliases)


def drop_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is non-NULL (pushed to the scan)."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def drop_blank(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where a listed column is NULL or the empty string."""
    for c in cols:
        df = df.where(F.col(c).isNotNull() & (F.col(c) != F.lit("")))
    return df


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Slice one category."""
    return df.where(F.col(col) == F.lit(value))


def drop_self_flows(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Keep rows whose two ends differ (a NULL end never equals anything)."""
    return df.where(F.col(src) != F.col(dst))


def tag(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant column naming the rows' origin."""
    return df.withColumn(name, F.lit(value))


def sample_rows(df: DataFrame, fraction: float = 1.0, seed: int | None = None) -> DataFrame:
    """Bernoulli sample without replacement; each row kept with probability ``fraction``.

    A fraction of 1 keeps every row.  The same seed and input partitioning
    give the same rows.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if fraction == 1.0:
        return df
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
