"""Benchmark questions that leaked into documents, also with changed numbers, names or units."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salarium.llm.storage import settle
from salarium.llm.words import Words, hash_spans, text_blocks

#: Words that name a unit of measurement or money.
UNITS = ("mm cm m km g kg mg t l ml s ms min h inch inches ft feet foot mile miles yard yards meter meters metre metres "
         "kilometer kilometers kilometre kilometres gram grams kilogram kilograms pound pounds ounce ounces liter liters "
         "litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
         "cent cents dollar dollars euro euros percent degrees celsius fahrenheit $ € £ % °").split()
_ONES = "one two three four five six seven eight nine".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
#: Numbers written as one word.
NUMBERS = ["zero", *_ONES, *("ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()), *_TENS,
           *(f"{ten}-{one}" for ten in _TENS for one in _ONES), "hundred", "thousand", "million", "billion", "dozen"]
_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
#: Size of the table that sorts out most windows before the join, whatever the benchmark's size.
FILTER_BITS = 22
#: Fewer words than these say too little as a template.
TEMPLATE_WORDS = 5

WINDOWS = "id long, at long, reading int, words int, bare boolean, window long, slots array<long>"


@cache
def _hashes(words: tuple[str, ...]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), dtype=np.uint8)
    ends = np.cumsum([len(w.encode()) + 1 for w in words]) - 1
    return np.sort(hash_spans(data, np.concatenate([[0], ends[:-1] + 1]), ends))


def _among(values: np.ndarray, words: list[str]) -> np.ndarray:
    known = _hashes(tuple(words))
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


class Templates(Words):
    """Words without case and outer punctuation; numbers, names and units become typed placeholders.

    ``slot`` marks the placeholders and ``values`` has the hash of what each
    word was.  A number has a digit; a name begins with a capital letter
    inside a sentence.  ``open`` marks words that may be either: capitalised
    ones that begin a sentence, and numbers in letters.  They stay words until
    ``fill`` makes them placeholders too.
    """

    def __init__(self, texts: list[bytes]):
        super().__init__(texts)
        data = self.data
        latin = np.concatenate([[False], data[:-1] == 0xC3])  # second bytes of À to ÿ
        capital = (data >= 65) & (data <= 90) | latin & (data >= 0x80) & (data <= 0x9E)
        folded = data + np.uint8(32) * capital
        mark = (data > 32) & (data < 127) & ~capital & ~((folded >= 97) & (folded <= 122)) & ~((data >= 48) & (data <= 57))
        digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
        # A word's core lies between its first and last byte that is no mark; words of marks stay whole.
        core = np.concatenate([np.flatnonzero(~mark), [len(data)]])
        start = core[np.searchsorted(core, self.start)]
        end = core[np.searchsorted(core, self.end - 1, side="right") - 1] + 1
        empty = start >= self.end
        start, end = np.where(empty, self.start, start), np.where(empty, self.end, end)
        self.values = hash_spans(folded, start, end)
        closed = np.isin(data[self.end - 1], np.frombuffer(b".!?:", dtype=np.uint8)) | (data[np.minimum(self.end, len(data) - 1)] == 10)
        opens = np.concatenate([[True], closed[:-1] | (self.text[1:] != self.text[:-1])])[:len(start)]
        upper = capital[start] | (data[start] == 0xC3) & capital[np.minimum(start + 1, len(data) - 1)]
        unit = _among(self.values, UNITS)
        number = digits[self.end] > digits[self.start]
        self.slot = number | unit | upper & ~opens
        self.hashes = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(self.slot, _NAME, self.values)))
        spelled = _among(self.values, NUMBERS)
        self.open = (upper | spelled) & ~number & ~unit & (spelled | ~self.slot)
        self._filled = np.where(spelled, _NUMBER, _NAME)

    def fill(self) -> None:
        self.hashes = np.where(self.open, self._filled, self.hashes)
        self.slot = self.slot | self.open

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First word, end, hash and bareness of each run of ``width`` words, or of all words of a shorter text.

        Bare windows are those of placeholders alone and those of fewer than
        ``TEMPLATE_WORDS`` words.  Their template would fit too much, so their
        hash is that of the words themselves.
        """
        at, window = self.shingles(width)
        end = np.minimum(at + width, np.cumsum(self.counts)[self.text[at]])
        slots = np.concatenate([[0], np.cumsum(self.slot)])
        bare = (slots[end] - slots[at] == end - at) | (end - at < TEMPLATE_WORDS)
        if bare.any():
            template, self.hashes = self.hashes, self.values
            window = np.where(bare, self.shingles(width)[1], window)
            self.hashes = template
        return at, end, window, bare


def _windows(table: DataFrame, widths: list[int], wanted: np.ndarray | None) -> DataFrame:
    """Template windows of columns ``id`` and ``text``, with the values in their slots.

    Windows with open words are there in two readings: as words (0) and as
    placeholders (1).  Others are the same in both (-1).
    """
    shared = table.sparkSession.sparkContext.broadcast(wanted)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, block in text_blocks(batch["text"]):
                words = Templates(block)
                begin = np.cumsum(words.counts) - words.counts
                values, opens = words.values.view(np.int64), np.concatenate([[0], np.cumsum(words.open)])
                for reading in (0, 1):
                    if reading:
                        words.fill()
                    for width in widths:
                        at, end, window, bare = words.windows(width)
                        either = opens[end] == opens[at]
                        keep = ~either if reading else np.ones(len(at), dtype=bool)
                        if shared.value is not None:
                            keep &= shared.value[window >> np.uint64(64 - FILTER_BITS)] & (end - at == width)
                        at, end, window, bare, either = (x[keep] for x in (at, end, window, bare, either))
                        text = words.text[at]
                        slots = [values[a:b][words.slot[a:b]] for a, b in zip(at, end)]
                        yield pd.DataFrame({"id": batch["id"].to_numpy()[text + first], "at": at - begin[text],
                                            "reading": np.where(either, -1, reading), "words": end - at, "bare": bare,
                                            "window": window.view(np.int64), "slots": pd.Series(slots, dtype=object)})

    return table.where("id is not null").mapInPandas(cut, WINDOWS)


def _agreeing(alignments: Column) -> Column:
    """The union of alignments whose slots agree, from the largest on; one that contradicts those before it is left out."""

    def add(union: Column, one: Column) -> Column:
        slots = F.array_union(union["slots"], one["slots"])
        return (F.when(F.size(slots) == F.size(F.array_distinct(slots.getField("item"))),
                       F.struct(slots.alias("slots"), F.array_union(union["at"], one["at"]).alias("at")))
                .otherwise(union))

    nothing = F.from_json(F.lit('{"slots": [], "at": []}'), "slots array<struct<item: long, doc: long>>, at array<long>")
    return F.aggregate(F.sort_array(alignments), nothing, add)


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = TEMPLATE_WORDS, similarity: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Both become templates; an item counts as leaked if one place of
    the document has at least ``similarity`` of its windows of ``width`` words.
    The slots must be consistent over that whole place, also where words were
    inserted or left out: equal values of the item stand for equal values of
    the document.  Sentence openers and numbers in letters may be words or
    placeholders; each of the two readings is checked by itself.  Returns
    ``doc_id``, ``item_id``, ``coverage`` (share of the item's windows) and
    ``verbatim`` (false if slots were changed).

    Windows of placeholders alone, as in a table of numbers, don't count,
    unless an item has no others; then its words must be the same.  So must
    those of an item of fewer than ``width`` words.  Rows with a NULL id or
    text, or without words, match nothing; repeated rows count once.  A table
    of fixed size, broadcast, drops windows that no item has; the join is exact.
    """
    items = benchmark.selectExpr("cast(item_id AS long) AS id", "cast(text AS string) AS text")
    known = settle(_windows(items, [width], None).withColumn("only", F.min("bare").over(Window.partitionBy("id")))
                   .where("only OR NOT bare").drop("only", "bare"), "benchmark-windows")
    cells = known.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("cell")).distinct().toPandas()["cell"]
    wanted = np.zeros(1 << FILTER_BITS, dtype=bool)
    wanted[cells.to_numpy(dtype=np.int64)] = True
    shorter = [r["words"] for r in known.where(F.col("words") < width).select("words").distinct().collect()]
    texts = docs.selectExpr("cast(doc_id AS long) AS id", "cast(text AS string) AS text")
    found = _windows(texts, [width, *shorter], wanted).select(
        F.col("id").alias("doc_id"), F.col("at").alias("doc_at"), "window", F.col("reading").alias("doc_reading"), F.col("slots").alias("doc_slots"))
    reading = F.greatest("reading", "doc_reading")
    matches = (found.join(known.withColumnRenamed("id", "item_id"), "window")
               .where("reading = doc_reading OR least(reading, doc_reading) = -1")
               .withColumn("reading", F.explode(F.when(reading < 0, F.array(F.lit(0), F.lit(1))).otherwise(F.array(reading))))
               .select("doc_id", "item_id", "reading", "at", (F.col("doc_at") - F.col("at")).alias("shift"),
                       F.arrays_zip(F.col("slots").alias("item"), F.col("doc_slots").alias("doc")).alias("slots")))
    pairs = F.array_distinct(F.flatten(F.collect_set("slots")))
    sizes = known.groupBy(F.col("id").alias("item_id")).agg(F.countDistinct("at").alias("size"))
    one = ["doc_id", "item_id", "reading"]
    aligned = (matches.groupBy(*one, "shift").agg(F.collect_set("at").alias("at"), pairs.alias("slots"))
               .where(F.size("slots") == F.size(F.array_distinct("slots.item")))
               .join(sizes, "item_id"))
    # Alignments less than an item apart belong to one place of the document.
    along = Window.partitionBy(*one).orderBy("shift")
    apart = F.col("shift") - F.lag("shift").over(along) >= F.col("size")
    places = (aligned.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0)))
              .withColumn("place", F.sum("apart").over(along))
              .groupBy(*one, "place", "size")
              .agg(_agreeing(F.collect_list(F.struct((-F.size("at")).alias("rank"), "shift", "at", "slots"))).alias("union")))
    return (places.select("doc_id", "item_id", (F.size("union.at") / F.col("size")).alias("coverage"),
                          F.forall("union.slots", lambda s: s["item"] == s["doc"]).alias("verbatim"))
            .where(F.col("coverage") >= similarity)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "verbatim")).alias("best"))
            .select("doc_id", "item_id", "best.coverage", "best.verbatim"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
