"""Language identification: naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters scored together; longer texts are scored alone.
BLOCK = 1 << 18


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def gram_buckets(texts: list[str], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the n-grams that end at or surround each letter.

    Every letter gives three: itself, itself after its predecessor, and
    itself between its neighbours.  Case is folded, and everything but
    letters counts as a blank.  Returns an array of (3, letters) buckets and
    the number of letters of each text.
    """
    padded = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = _letters()[codes]
    at = np.flatnonzero(letter)
    codes = np.where(letter, codes, 32).astype(np.uint64)
    one, before, after = codes[at], codes[at - 1], codes[at + 1]
    grams = np.stack([one, (before << np.uint64(21)) | one | np.uint64(1 << 63),
                      (before << np.uint64(42)) | (one << np.uint64(21)) | after])
    grams *= np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    ends = np.cumsum([len(p) for p in padded])
    return (grams >> np.uint64(64 - bits)).astype(np.int64), np.diff(np.searchsorted(at, ends), prepend=0)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each n-gram bucket (rows: languages)."""

    languages: tuple[str, ...]
    log_probs: np.ndarray
    bits: int

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each text (-1 without letters), and its probability."""
        best, prob = np.full(len(texts), -1), np.zeros(len(texts))
        buckets, sizes = gram_buckets(texts, self.bits)
        full = np.flatnonzero(sizes)
        if not len(full) or not self.languages:
            return best, prob
        starts = (np.cumsum(sizes) - sizes)[full]
        sums = np.stack([sum(np.add.reduceat(row[b], starts, dtype=np.float64) for b in buckets)
                         for row in self.log_probs])
        best[full] = sums.argmax(0)
        prob[full] = 1 / np.exp(sums - sums.max(0)).sum(0)
        return best, prob


def _blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``BLOCK`` characters together."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > BLOCK:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def fit_languages(labelled: DataFrame, per_language: int = 4000, bits: int = 16,
                  smoothing: float = 0.5) -> LanguageModel:
    """Learn the n-gram probabilities from columns ``text`` and ``lang``.

    About ``per_language`` texts of each language are used, chosen by a hash
    of the text, whole; a language with fewer texts gives all.  Rows with a
    NULL in either column are left out.  Without rows, the model knows no
    language.  Counts are summed by Spark; at most languages x 2^``bits``
    numbers travel to the driver and back to the executors.
    """
    labelled = labelled.select("text", "lang").dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros((0, 1 << bits), dtype=np.float32), bits)
    share = F.create_map(*[x for lang in languages for x in (F.lit(lang), F.lit(min(1.0, per_language / sizes[lang])))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(languages), 1 << bits), dtype=np.int64)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                texts = texts.tolist()
                for a, b in _blocks(texts):
                    grams, _ = gram_buckets(texts[a:b], bits)
                    total[languages.index(lang)] += np.bincount(grams.ravel(), minlength=1 << bits)
        row, bucket = np.nonzero(total)
        yield pd.DataFrame({"row": row, "bucket": bucket, "n": total[row, bucket]})

    sums = (chosen.mapInPandas(count, "row int, bucket int, n long")
            .groupBy("row", "bucket").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((len(languages), 1 << bits), smoothing)
    table[sums["row"], sums["bucket"]] += sums["n"]
    return LanguageModel(languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32), bits)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the whole ``text`` of each row.

    A NULL text, or one without letters, is ``und`` with score 0.  Columns of
    those names are replaced; all others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*shared.value.languages, "und"], dtype=object)
        for texts in series:
            texts = ["" if t is None else t for t in texts]
            parts = [shared.value.score(texts[a:b]) for a, b in _blocks(texts)] or [(np.zeros(0, int), np.zeros(0))]
            best, prob = (np.concatenate(x) for x in zip(*parts))
            yield pd.DataFrame({"lang_pred": names[best], "score": prob})

    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    once = predict.asNondeterministic()  # else a filter on the result would predict again
    return (docs.withColumn("_language", once(F.col("text").cast("string")))
            .select(*names, "_language.lang_pred", "_language.score"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a third of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop("text")
