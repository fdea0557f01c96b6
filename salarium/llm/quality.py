"""Quality rules for texts, applied as a short-circuit cascade.  All in DataFrame functions."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.storage import settle

_BLANKS = r"[\x20\x09-\x0D]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """A reason to reject a text; ``rejects`` may use ``text`` and the measures."""

    name: str
    rejects: str


RULES = (
    Rule("word length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("symbols", "n_symbols * 10 > n_words"),
    Rule("repeated lines", "n_dup_lines * 10 > n_lines * 3"),
    Rule("few letters", r"regexp_count(text, '\\p{L}') * 10 < word_chars * 7"),
    Rule("capitals", r"regexp_count(text, '\\p{Lu}') * 10 > word_chars * 4"),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, width: int) -> Column:
    """How many words lie in windows of ``width`` words that the text has twice or more."""

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - at, F.lit(width))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def repeated(places: Column) -> Column:
        same = lambda place, i: F.coalesce(F.get(places, i)["window"] == place["window"], F.lit(False))
        return F.transform(F.filter(places, lambda place, i: same(place, i - 1) | same(place, i + 1)), lambda place: place["at"])

    def count(windows: Column) -> Column:
        places = F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
        return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0)
                .otherwise(_let(F.sort_array(_let(places, repeated)), covered)))

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (width - 1)), lambda at: F.xxhash64(F.slice(words, at, width)))
    return F.when(F.size(words) <= width, 0).otherwise(_let(windows, count))


def measure_texts(docs: DataFrame, width: int = 5) -> DataFrame:
    """Add the measures of each whole ``text`` (NULL: empty), replacing columns of those names.

    ``n_words`` and ``word_chars`` (words are runs of anything but ASCII
    blanks), ``n_symbols`` (``#*$%&|<>``), ``n_lines`` and ``n_dup_lines``
    (lines with a word, and those equal to an earlier one) and
    ``n_repeat_words`` (words in ``width``-word windows that occur twice or more).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_line = _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))

    def measures(words: Column) -> Column:
        values = [F.size(words), F.char_length(F.array_join(words, "")), F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
                  by_line["n"], by_line["dup"], _repeated_words(words, width)]
        return F.struct(*[v.cast("long").alias(n) for v, n in zip(values, MEASURES)])

    names = [c for c in docs.columns if c not in MEASURES]
    return (docs.withColumn("_measures", _let(F.array_remove(F.split(text, _BLANKS), ""), measures))
            .select(*names, "_measures.*"))


def order_rules(measured: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 2000) -> list[Rule]:
    """Order rules by how many rows they reject per second on a sample of about ``sample_rows``.

    The order decides only how soon a text is rejected, never whether.
    """
    rows = measured.count()
    sample = settle(measured.where(F.rand(1) < sample_rows / max(rows, 1)), "rule-sample")

    def rejected(condition: str) -> tuple[float, int]:
        query = sample.agg(F.count_if(F.expr(condition)))
        runs = []
        for _ in range(2):  # the first run compiles
            start = time.perf_counter()
            count = query.first()[0]
            runs.append(time.perf_counter() - start)
        return min(runs), count

    idle, _ = rejected("text IS NULL")
    rates = {}
    for rule in rules:
        seconds, count = rejected(rule.rejects)
        rates[rule.name] = count / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda rule: -rates[rule.name])


def apply_cascade(measured: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rejected_by``, the first rule in order that rejects the text, else NULL; later rules aren't evaluated."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(F.expr(rule.rejects), F.lit(rule.name)).otherwise(verdict)
    return measured.withColumn("rejected_by", verdict)


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure texts and judge them: ``base_failed`` and ``kept``.

    A text fails the base check with fewer than ten words or with over a
    fifth of its words in repeated windows; the cascade judges the others.
    """
    order = order_rules(measure_texts(docs.select("text")), rules)
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    judged = apply_cascade(measure_texts(docs).withColumn("base_failed", failed), order)
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()).drop("rejected_by")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept")
