"""Removal of passages that repeat word for word anywhere in the corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.storage import settle
from salarium.llm.suffixes import Texts, shared_with_neighbour, suffix_array
from salarium.llm.words import slide, text_blocks

#: Bytes of strings suffix-sorted at a time.
SORT_BLOCK = 1 << 21
#: Most window starts in one run.
LONGEST_RUN = 1024
_KEY = ["text_a", "text_b"]
RESULTS = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]


def _identity(text: Column) -> list[Column]:
    """128 bits that stand for a text."""
    return [F.xxhash64(F.lit(1), text).alias("text_a"), F.xxhash64(F.lit(2), text).alias("text_b")]


class Anchors:
    """Anchors of all ``length``-byte windows of some texts.

    A window's anchor is the smallest hash among the short strings inside it,
    so equal windows have equal anchors wherever they stand, and neighbouring
    windows mostly share theirs.
    """

    def __init__(self, texts: list[bytes], length: int):
        gram = 1 << max(0, (length // 3).bit_length() - 1)
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.first = np.cumsum(sizes) - sizes
        self.span = length - gram + 1
        data = np.frombuffer(b"".join(texts) + bytes(length), dtype=np.uint8)
        self.text = np.concatenate([np.repeat(np.arange(len(texts)), sizes), [-1]])
        hashes, step, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
        while step < gram:
            hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
            step, factor = 2 * step, factor * factor % (1 << 64)
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        self.hashes = (hashes ^ (hashes >> np.uint64(32))) | np.uint64(1)
        anchors = slide(np.minimum, self.hashes, self.span)
        inside = np.arange(len(anchors)) + length <= np.append(self.first + sizes, 0)[self.text]
        #: The anchor of the window that starts at each byte; 0 where the text ends before the window.
        self.anchors = np.where(inside, anchors, 0)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and anchor of every place where an anchor stands."""
        edge = np.zeros(self.span - 1, dtype=np.uint64)
        most = slide(np.maximum, np.concatenate([edge, self.anchors]), self.span)
        at = np.flatnonzero(most == self.hashes[:len(most)])
        return self.text[at], self.hashes[at].view(np.int64)

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, first start, number of windows, and anchor of each run of windows with one anchor."""
        new = np.concatenate([[True], (self.anchors[1:] != self.anchors[:-1]) | (self.text[1:] != self.text[:-1])])
        at = np.arange(len(new))
        new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % LONGEST_RUN == 0
        begin = np.flatnonzero(new)
        count = np.diff(begin, append=len(new))
        begin, count = begin[self.anchors[begin] > 0], count[self.anchors[begin] > 0]
        text = self.text[begin]
        return text, begin - self.first[text], count, self.anchors[begin].view(np.int64)


def _shared_anchors(texts: DataFrame, length: int) -> DataFrame:
    """For each text, the anchors that another text has too, or that it has in two places."""

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, block in text_blocks(batch["text"]):
                owner, anchor = Anchors(block, length).places()
                rows = pd.DataFrame({"row": owner + first, "anchor": anchor})
                rows = rows.groupby(["row", "anchor"], sort=False).size().rename("n").reset_index()
                yield pd.DataFrame({"text_a": batch["text_a"].to_numpy()[rows["row"]],
                                    "text_b": batch["text_b"].to_numpy()[rows["row"]],
                                    "anchor": rows["anchor"], "again": rows["n"] > 1})

    found = texts.mapInPandas(anchors, "text_a long, text_b long, anchor long, again boolean")
    shared = (found.groupBy("anchor").agg(F.min("text_a").alias("least"), F.max("text_a").alias("most"),
                                          F.max("again").alias("again"))
              .where("again or least != most").select("anchor"))
    return found.join(shared, "anchor", "left_semi").groupBy(*_KEY).agg(F.collect_set("anchor").alias("anchors"))


def _passages(texts: DataFrame, length: int) -> DataFrame:
    """The stretches of text under each shared anchor: text, start, anchor and body."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, block in text_blocks(batch["text"]):
                owner, start, count, anchor = Anchors(block, length).runs()
                wanted = batch["anchors"].iloc[first:first + len(block)]
                keys = np.repeat(np.arange(len(block)), [len(a) for a in wanted])
                wanted = np.concatenate([np.asarray(a, dtype=np.int64) for a in wanted])
                mix = np.int64(0x2545F4914F6CDD1D)  # a rare wrong match costs some sorting, not a wrong result
                keep = np.isin(anchor + owner * mix, wanted + keys * mix)
                owner, start, count, anchor = owner[keep], start[keep], count[keep], anchor[keep]
                yield pd.DataFrame({
                    "text_a": batch["text_a"].to_numpy()[owner + first], "text_b": batch["text_b"].to_numpy()[owner + first],
                    "start": start, "anchor": anchor,
                    "body": [block[o][s:s + n + length - 1] for o, s, n in zip(owner, start, count)]})

    return texts.mapInPandas(cut, "text_a long, text_b long, start long, anchor long, body binary")


def _repeated_starts(bodies: DataFrame, length: int) -> DataFrame:
    """Ranges of window starts in each body whose window stands in another place as well."""

    def judge(rows: list[tuple]) -> pd.DataFrame:
        texts = Texts([r[2] for r in rows])
        shared = shared_with_neighbour(texts, suffix_array(texts), length)
        often = np.array([r[3] > 1 for r in rows])
        shared |= np.repeat(often, texts.ends - texts.starts + 1) & (texts.rest >= length)
        edge = np.diff(shared.astype(np.int8), prepend=0, append=0)
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)  # no range reaches over a separator
        body = np.searchsorted(texts.ends, begin)
        return pd.DataFrame({"body_a": [rows[b][0] for b in body], "body_b": [rows[b][1] for b in body],
                             "begin": begin - texts.starts[body], "end": end - texts.starts[body]})

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size, last = [], 0, None
        for batch in batches:
            for anchor, *row in zip(*(batch[c] for c in ("anchor", "body_a", "body_b", "body", "n"))):
                if size >= SORT_BLOCK and anchor != last:
                    yield judge(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
                last = anchor
        if rows:
            yield judge(rows)

    return (bodies.repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(sort, "body_a long, body_b long, begin long, end long"))


def _remove(text: bytes, ranges: list | None, copied: bool, length: int) -> tuple[int, int, bytes]:
    """Bytes removed, runs removed, and what is left."""
    if copied and len(text) >= length:
        return len(text), 1, b""
    left, removed, spans, at = [], 0, 0, 0
    for start, end in sorted((int(r["start"]), int(r["end"])) for r in (ranges if ranges is not None else ())):
        spans += start > at or not spans
        left.append(text[at:max(at, start)])
        removed += end - max(at, start) if end > at else 0
        at = max(at, end)
    return removed, spans, b"".join(left) + text[at:]


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that stands anywhere else too.

    Texts count as UTF-8 bytes; a match lies within one document, its copy in
    the same or another one, and overlapping copies count.  All is judged on
    the input.  Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_sha256`` and ``kept`` (the remaining bytes) to each row of
    ``docs``; columns of those names are replaced, all others pass through.
    A NULL text counts as empty.

    Equal texts are joined into one first.  Windows of the rest meet by
    anchors, short strings chosen by their hash, and only stretches around
    anchors that occur twice are suffix-sorted, each different stretch once.
    One task holds the different stretches around one anchor.
    """
    names = [c for c in docs.columns if c not in (*_KEY, *RESULTS)]
    whole = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(whole.alias("text"), *_identity(whole))
    anchors = settle(_shared_anchors(keyed, length), "shared-anchors")
    texts = keyed.groupBy(*_KEY).agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    passages = (_passages(texts.join(anchors, _KEY).select(*_KEY, "text", "anchors"), length)
                .withColumns({"body_a": F.xxhash64(F.lit(1), "body"), "body_b": F.xxhash64(F.lit(2), "body")}))
    bodies = (passages.groupBy("anchor", "body_a", "body_b", "body").agg(F.count(F.lit(1)).alias("n")))
    ranges = (passages.select(*_KEY, "start", "body_a", "body_b")
              .join(_repeated_starts(bodies, length), ["body_a", "body_b"])
              .groupBy(*_KEY)
              .agg(F.collect_list(F.struct((F.col("start") + F.col("begin")).alias("start"),
                                           (F.col("start") + F.col("end") + length - 1).alias("end"))).alias("ranges")))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for a, b, text, copies, ranges in zip(*(batch[c] for c in (*_KEY, "text", "copies", "ranges"))):
                text = text.encode()
                removed, spans, kept = _remove(text, ranges, copies > 1, length)
                rows.append((a, b, len(text), removed, spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=[*_KEY, *RESULTS])

    results = texts.join(ranges, _KEY, "left").mapInPandas(
        remove, "text_a long, text_b long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return docs.select(*names, *_identity(whole)).join(results, _KEY).select(*names, *RESULTS)


def kept_text(kept: Column) -> Column:
    """The remaining bytes as text, without characters of which a part was removed."""
    return F.regexp_replace(F.make_valid_utf8(kept.cast("string")), "\ufffd", "")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that repeat in the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
