"""Packing of tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.ranking import number_within
from salarium.llm.storage import settle
from salarium.llm.tokens import Encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                 with_ids: bool = True) -> DataFrame:
    """Tokenize whole texts and cut only those longer than ``capacity``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers) and, if ``with_ids``, the ids
    themselves in that binary form.  Every document ends with ``end_id``; a
    NULL or empty text has that id only.  Of a cut document all pieces but
    the first are full, so the remainder can share a sequence.
    """
    schema = PIECES + (", ids binary" if with_ids else "")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(tokenizer_file)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = (encoder.encode(text) if text else b"") + end
                n = len(ids) // 4
                stops = range((n - 1) % capacity + 1, n + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    part = ids[4 * start:4 * stop]
                    rows.append((doc, piece, start, stop - start, zlib.crc32(part), part)[:5 + with_ids])
                    start = stop
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(cut, schema)


def best_fit_runs(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Best-fit placement of pieces known only by how many have each length.

    Lengths are swept from the longest down.  The pieces of a length go to
    the smallest gap that takes them, by rank: the first pieces to the first
    sequence with that gap, and so on; then the gaps are updated and the
    sweep goes on with the next larger gap, or with new sequences.  Returns
    the placements as rows (length, first rank, first sequence, pieces per
    sequence, offset), sorted by length and rank, and the number of sequences.
    Work and memory depend on ``capacity`` alone, not on the number of pieces.
    """
    free: dict[int, deque] = defaultdict(deque)  # gap -> blocks of sequences (first, count) with that gap
    gaps: list[int] = []  # the gaps in use, sorted
    runs, sequences = [], 0

    def give(gap: int, first: int, count: int, front: bool = False) -> None:
        if gap and count:
            if not free[gap]:
                insort(gaps, gap)
            (free[gap].appendleft if front else free[gap].append)((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, count = free[gap].popleft()
                if not free[gap]:
                    gaps.pop(at)
            else:
                gap, first, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
            each = gap // length
            full = min(count, left // each)
            rest = left - full * each if full < count else 0
            runs.append((length, rank, first, each, capacity - gap))
            give(gap - each * length, first, full)
            give(gap - rest * length, first + full, 1 if rest else 0)
            give(gap, first + full + (rest > 0), count - full - (rest > 0), front=True)
            rank += full * each + rest
            left -= full * each + rest
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5), sequences


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a ``sequence_id`` and a gapless ``offset`` in it.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``);
    other columns pass through, and ones named like the results are replaced.
    Pieces are ranked within their length by many tasks; only the count of
    each length, at most ``capacity`` numbers, travels to the driver, where
    the best-fit sweeps run on whole ranges of ranks.  ``pieces`` is read
    more than once and should be a written table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    runs, _ = best_fit_runs(counts, capacity)
    shared = pieces.sparkSession.sparkContext.broadcast(runs)  # bounded by the capacity
    ranked = number_within(pieces, "length", ["doc_id", "piece"], "_rank")

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        runs = shared.value
        span = np.int64(1) << 40  # ranks stay below it
        at = np.searchsorted(runs[:, 0] * span + runs[:, 1], length.to_numpy() * span + rank.to_numpy(), "right") - 1
        size, first_rank, first, each, offset = runs[at].T
        bin_, slot = np.divmod(rank.to_numpy() - first_rank, each)
        return pd.DataFrame({"sequence_id": first + bin_, "offset": offset + slot * size})

    return (ranked.withColumn("_place", place("length", "_rank"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenize ``docs`` and pack them; the pieces carry a checksum of their ids, not the ids."""
    pieces = token_pieces(docs, tokenizer_file or default_tokenizer(), capacity, with_ids=False)
    return pack(settle(pieces, "token-pieces"), capacity)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packed_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
