"""Additive effects of categories on a number, by least squares.

A number is modelled as a constant plus one effect for each of a row's
categories.  The normal equations need only counts and sums per pair of
categories, so rows are aggregated once and never reach the driver.  One
column, ``wide``, may have any number of values: its effects are eliminated
from the equations value by value in Spark, which leaves a small exact system
for the values of the other columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salarium.sources.tables import shared_dir

#: The small system has a row for each value of the columns other than ``wide``; with more than this, it is refused.
MOST_VALUES = 4000
#: Tasks that eliminate wide values; each returns one small matrix per model.
TASKS = 16
#: Below this, relative to the largest, a direction of the scaled equations is undetermined.
NOTHING = 1e-10


@dataclass(frozen=True)
class Effects:
    """Fitted effects, for one model or for one model per fold that has not seen the fold.

    ``values`` are the (column, value as text) of the small columns, ``counts``
    their rows.  ``constant`` has a number per model, ``small`` an array per
    model.  ``wide`` is a table of ``value``, ``records``, ``effects`` (one per
    model) and ``free``.  Two effects of one column can be compared if their
    ``free`` is equal: equally good fits then agree on the difference.
    """

    columns: list[str]
    values: list[tuple[str, str | None]]
    counts: list[int]
    constant: np.ndarray
    small: np.ndarray
    free: np.ndarray
    wide: DataFrame

    def code(self, column: str) -> Column:
        """Index into ``values`` of a row's value in ``column``."""
        return _code(column, self.values)

    def predict(self, fold: Column, wide_effects: Column) -> Column:
        """The number to expect for a row, from the model of ``fold``."""
        models = ", ".join("array(" + ", ".join(f"{float(x)!r}D" for x in row) + ")" for row in self.small)
        constants = ", ".join(f"{float(x)!r}D" for x in self.constant)
        total = F.get(F.expr(f"array({constants})"), fold) + F.coalesce(F.get(wide_effects, fold), F.lit(0.0))
        for column in self.columns:
            total = total + F.get(F.get(F.expr(f"array({models})"), fold), self.code(column))
        return total


def _code(column: str, values: list[tuple[str, str | None]]) -> Column:
    known = [F.lit(x) for i, (name, value) in enumerate(values) if name == column and value is not None for x in (value, i)]
    missing = next((i for i, (name, value) in enumerate(values) if name == column and value is None), -1)
    text = F.col(column).cast("string")
    return F.coalesce(F.try_element_at(F.create_map(*known), text), F.lit(missing)) if known else F.lit(missing)


def _distinct_values(df: DataFrame, columns: list[str]) -> tuple[list[tuple[str, str | None]], list[int]]:
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("at")
    rows = df.select(each).groupBy("at").agg(F.count(F.lit(1)).alias("n")).limit(MOST_VALUES + 1).collect()
    if len(rows) > MOST_VALUES:
        raise ValueError(f"more than {MOST_VALUES} values in {columns}; choose the column with most of them as the wide one")
    rows.sort(key=lambda r: (columns.index(r["at"]["name"]), r["at"]["value"] is None, r["at"]["value"] or ""))
    return [(r["at"]["name"], r["at"]["value"]) for r in rows], [r["n"] for r in rows]


def _wide_vectors(batch: pd.DataFrame, folds: int, size: int) -> np.ndarray:
    """Per wide value and model: its training rows with each small value, all its rows, and their sum."""
    out = np.zeros((len(batch), folds, size + 2))
    for i, cells in enumerate(batch["cells"]):
        for cell in cells:
            out[i, cell["fold"], cell["i"]] += cell["x"]
    return out.sum(axis=1, keepdims=True) - out if folds > 1 else out


def fit_effects(df: DataFrame, target: str, columns: Sequence[str], wide: str, fold: Column | None = None, folds: int = 1,
                ridge: float = 0.0) -> Effects:
    """Fit the effects of ``columns`` and ``wide`` on ``target`` over all rows; NULL is a value like any other.

    With ``fold`` (0 to ``folds`` - 1), there is one model per fold, trained on
    the rows of all others.  ``ridge`` pulls effects towards 0, as that many
    further rows of each value without an effect would.
    """
    columns = list(columns)
    shared_dir(df.sparkSession)
    values, counts = _distinct_values(df, columns)
    size = len(values)
    codes = [_code(c, values).alias(f"_c{i}") for i, c in enumerate(columns)]
    names = [f"_c{i}" for i in range(len(columns))]
    profiles = (df.select((fold if fold is not None else F.lit(0)).cast("int").alias("fold"), F.col(wide).cast("string").alias("value"),
                          F.col(target).cast("double").alias("y"), *codes)
                .groupBy("fold", "value", *names).agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("y").alias("y")).checkpoint())

    pairs = F.array(*[F.struct(F.col(a).alias("i"), F.col(b).alias("j")) for k, a in enumerate(names) for b in names[k:]])
    cells = (profiles.select("fold", "n", "y", F.inline(pairs)).groupBy("fold", "i", "j").agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
             .toArrow().to_pandas())
    own, sums = np.zeros((folds, size, size)), np.zeros((folds, size))
    at, i, j = (cells[c].to_numpy(dtype=int) for c in ("fold", "i", "j"))
    own[at, i, j] = own[at, j, i] = cells["n"]
    sums[at[i == j], i[i == j]] = cells["y"][i == j]

    parts = F.array(*[F.struct(F.col(c).alias("i"), F.col("n").alias("x")) for c in names],
                    F.struct(F.lit(size).alias("i"), F.col("n").alias("x")), F.struct(F.lit(size + 1).alias("i"), F.col("y").alias("x")))
    vectors = (profiles.select("value", "fold", F.inline(parts)).groupBy("value", "fold", "i").agg(F.sum("x").alias("x"))
               .groupBy("value").agg(F.collect_list(F.struct("fold", "i", "x")).alias("cells")).checkpoint())

    def eliminate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((folds, size + 2, size + 2))
        for batch in batches:
            for start in range(0, len(batch), 256):
                x = _wide_vectors(batch.iloc[start:start + 256], folds, size)
                weight = 1 / np.maximum(x[:, :, size] + ridge, 1e-300)
                for model in range(folds):
                    total[model] += x[:, model].T @ (x[:, model] * np.where(x[:, model, size] > 0, weight[:, model], 0)[:, None])
        yield pd.DataFrame({"total": [total.tobytes()]})

    gone = np.zeros((folds, size + 2, size + 2))
    for row in vectors.coalesce(TASKS).mapInPandas(eliminate, "total binary").collect():
        gone += np.frombuffer(row["total"]).reshape(gone.shape)

    first = [k for k, (name, _) in enumerate(values) if name == columns[0]]
    constant, small, free = np.zeros(folds), np.zeros((folds, size)), np.zeros((size, 0))
    for model in range(folds):
        rows, y = (own.sum(axis=0) - own[model], sums.sum(axis=0) - sums[model]) if folds > 1 else (own[0], sums[0])
        n = np.diag(rows)
        constant[model] = y[first].sum() / max(n[first].sum(), 1)
        left = rows - gone[model, :size, :size] + ridge * np.eye(size)
        right = y - constant[model] * n - (gone[model, :size, size + 1] - constant[model] * gone[model, :size, size])
        scale = 1 / np.sqrt(np.maximum(n + ridge, 1))
        weights, directions = np.linalg.eigh(left * scale[:, None] * scale)
        known = weights > NOTHING * max(weights.max(initial=0), 1)
        small[model] = scale * (directions[:, known] @ ((directions[:, known].T @ (scale * right)) / weights[known]))
        free = scale[:, None] * directions[:, ~known]
        free = free / np.abs(free).max(axis=0, initial=1e-300)

    def wide_effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start:start + 256]
                x = _wide_vectors(part, folds, size)
                n = x[:, :, size]
                rest = x[:, :, size + 1] - constant * n - np.einsum("vms,ms->vm", x[:, :, :size], small)
                yield pd.DataFrame({"value": part["value"], "effects": list(rest / np.maximum(n + ridge, 1e-9)),
                                    "records": n[:, 0].astype(np.int64), "free": list((x[:, 0, :size] / np.maximum(n[:, :1], 1)) @ free)})

    table = vectors.mapInPandas(wide_effects, "value string, effects array<double>, records long, free array<double>")
    return Effects(columns, values, counts, constant, small, free, table)
