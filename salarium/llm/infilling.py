"""Fill-in-the-middle examples: texts cut in three, rearranged behind sentinels, and restored."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts 0 to 2 of a cut text are its prefix, middle and suffix; parts 3 to 5 are these sentinels.
SENTINELS = ("<P>", "<S>", "<M>")
#: The parts of each form, in the order of its output.
FORMS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
#: Characters of output that a task holds before it hands them on.
FLUSH = 1 << 23


@dataclass(frozen=True)
class PieceTable:
    """A text as ``pieces`` (buffer, start, end) of ``buffers``, which are never changed or copied."""

    buffers: tuple[str, ...]
    pieces: tuple[tuple[int, int, int], ...]

    @classmethod
    def of(cls, text: str) -> PieceTable:
        return cls((text,), ((0, 0, len(text)),))

    def cut(self, at: int) -> PieceTable:
        """Split the first piece that reaches character ``at``; either part may be empty."""
        for i, (buffer, start, end) in enumerate(self.pieces):
            if at <= end - start:
                halves = (buffer, start, start + at), (buffer, start + at, end)
                return PieceTable(self.buffers, self.pieces[:i] + halves + self.pieces[i + 1:])
            at -= end - start
        raise IndexError("cut behind the end of the text")

    def append(self, *texts: str) -> PieceTable:
        """Add a buffer and a piece for each of ``texts``."""
        first = len(self.buffers)
        return PieceTable(self.buffers + texts, self.pieces + tuple((first + i, 0, len(t)) for i, t in enumerate(texts)))

    def arrange(self, order: tuple[int, ...]) -> PieceTable:
        """The pieces in another order."""
        return PieceTable(self.buffers, tuple(self.pieces[i] for i in order))

    def restore(self, order: tuple[int, ...]) -> PieceTable:
        """Undo ``arrange``."""
        return self.arrange(tuple(sorted(range(len(order)), key=order.__getitem__)))

    def __iter__(self) -> Iterator[str]:
        return (self.buffers[buffer][start:end] for buffer, start, end in self.pieces)

    def sha256(self) -> str:
        """Digest of the text in UTF-8, one piece at a time."""
        digest = hashlib.sha256()
        for part in self:
            digest.update(part.encode())
        return digest.hexdigest()


def arranged(text: str, first: int, second: int, form: str) -> PieceTable:
    """``text`` cut after ``first`` and ``second`` characters (in ascending order), as the output of ``form``."""
    return PieceTable.of(text).cut(second).cut(first).append(*SENTINELS).arrange(FORMS[form])


def read_back(output: str, form: str) -> PieceTable:
    """The text from which ``output`` was made, as pieces of ``output``."""
    if form == "plain":
        return PieceTable.of(output)
    table, edges, at = PieceTable.of(output), [], 0
    for part in FORMS[form]:
        if part > 2:
            at = output.index(SENTINELS[part - 3], at)
            edges += [at, at + len(SENTINELS[part - 3])]
    for edge in reversed(edges[1:]):  # the first sentinel opens the output
        table = table.cut(edge)
    parts = table.restore(FORMS[form])
    return PieceTable(parts.buffers, parts.pieces[:3])


def plan_cuts(key: str, text: str, fim_percent: int, spm_percent: int) -> tuple[str, int, int]:
    """Form and places of the cuts, from the digest of ``key``."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, two, whether, which = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or whether % 100 >= fim_percent or any(s in text for s in SENTINELS):
        return "plain", 0, 0
    places = one % (len(text) + 1), two % (len(text) + 1)
    return "spm" if which % 100 < spm_percent else "psm", min(places), max(places)


def fill_in_middle(docs: DataFrame, fim_percent: int = 90, spm_percent: int = 20, seed: int = 1) -> DataFrame:
    """Rearrange whole texts, so that a model learns to write a middle between its surroundings.

    Returns ``doc_id``, ``n`` (characters of the text), ``form``,
    ``prefix_chars`` and ``middle_chars`` (NULL if plain), ``output`` and
    ``output_sha256``.  About ``fim_percent`` of the texts are cut, of these
    ``spm_percent`` with the suffix first; the id and ``seed`` alone decide,
    so a rerun gives the same rows.  Empty and NULL texts, and texts that hold
    a sentinel, stay plain.  Rows without an id share one digest; repeated
    rows give equal rows.  Other columns are not read.
    """

    def rearrange(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
        for batch in batches:
            rows, held = [], 0
            for doc_id, key, text in zip(batch["doc_id"], batch["key"], batch["text"]):
                form, first, second = plan_cuts(key, text, fim_percent, spm_percent)
                table = PieceTable.of(text) if form == "plain" else arranged(text, first, second, form)
                sizes = (None, None) if form == "plain" else (first, second - first)
                rows.append((doc_id, len(text), form, *sizes, "".join(table), table.sha256()))
                held += len(text)
                if held > FLUSH:
                    yield pd.DataFrame(rows, columns=names, dtype=object)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=names, dtype=object)

    keyed = docs.select(F.col("doc_id").cast("string").alias("doc_id"),
                        F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).alias("key"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    made = keyed.mapInPandas(rearrange, "doc_id string, n long, form string, prefix_chars long, middle_chars long, "
                                        "output string, output_sha256 string")
    return made.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def restored_sha256(output: Column, form: Column) -> Column:
    """Digest of the text that ``output`` was made from, rebuilt from ``output`` and ``form`` alone."""

    @F.pandas_udf("string")
    def digest(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([read_back(o, f).sha256() for o, f in zip(outputs, forms)], dtype=object)

    return digest(output, form)


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document was rearranged, with digests of the output and of the text read back from it."""
    made = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return made.withColumn("restored_sha256", restored_sha256(F.col("output"), F.col("form"))).drop("output")
