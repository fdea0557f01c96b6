"""Near-duplicate documents by weighted minwise sampling."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.components import components
from salarium.llm.storage import settle
from salarium.llm.words import Words, mix, text_blocks

_TEXT = "coalesce(cast(text AS string), '') AS text"


@dataclass(frozen=True)
class ShingleWeights:
    """TF-IDF weights of word shingles.

    A shingle's inverse document frequency is the mean over its words, whose
    document counts are kept in a fixed number of hash buckets.
    """

    idf: np.ndarray
    width: int = 5

    def weigh(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, hash and weight of each different shingle, sorted by text and hash."""
        words = Words(texts)
        at, shingle = words.shingles(self.width)
        total = np.concatenate([[0], np.cumsum(self.idf[words.hashes % np.uint64(len(self.idf))])])
        size = np.minimum(self.width, words.counts[words.text[at]])
        idf = (total[at + size] - total[at]) / size
        text = words.text[at]
        order = np.lexsort((shingle, text))
        text, shingle, idf = text[order], shingle[order], idf[order]
        new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])])[:len(text)])
        return text[new], shingle[new], np.diff(new, append=len(text)) * idf[new]


def fit_weights(docs: DataFrame, buckets: int = 1 << 16) -> ShingleWeights:
    """Count in how many documents each word stands, over all of ``docs``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, docs = np.zeros(buckets, dtype=np.int64), 0
        for batch in batches:
            docs += len(batch)
            for _, block in text_blocks(batch["text"]):
                words = Words(block)
                seen = np.unique(words.text * buckets + (words.hashes % np.uint64(buckets)).astype(np.int64))
                total += np.bincount(seen % buckets, minlength=buckets)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": np.append(found, -1), "n": np.append(total[found], docs)})

    sums = (docs.selectExpr(_TEXT).mapInPandas(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas().set_index("bucket")["n"])
    documents = int(sums.get(-1, 0))
    counts = sums.drop(-1, errors="ignore").reindex(range(buckets), fill_value=0).to_numpy()
    return ShingleWeights(1 + np.log((1 + documents) / (1 + np.minimum(counts, documents))))


def consistent_samples(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, samples: int) -> np.ndarray:
    """Improved consistent weighted samples of each text in turn, as (texts with shingles, ``samples``) hashes.

    Two texts agree in a sample with a probability equal to their weighted
    Jaccard similarity.  The random numbers of a shingle come from its hash.
    """
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    out = np.empty((len(starts), samples), dtype=np.uint64)
    log_weight = np.log(weight).astype(np.float32)
    index = np.arange(len(shingle))
    low, scale = np.uint64(0xFFFFF), np.float32(2.0 ** -20)

    def uniform(bits: np.ndarray, shift: int) -> np.ndarray:
        return (((bits >> np.uint64(shift)) & low).astype(np.float32) + np.float32(0.5)) * scale

    for k in range(samples):
        one = mix(shingle + np.uint64((2 * k + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        two = mix(one)
        rate = -np.log(uniform(one, 0) * uniform(one, 20))
        shift = uniform(one, 40)
        level = np.floor(log_weight / rate + shift)
        cost = np.log(-np.log(uniform(two, 0) * uniform(two, 20))) - rate * (level - shift + 1)
        bits = cost.view(np.int32)
        ordered = (bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype(np.int64)  # integers in the order of the floats
        least = np.minimum.reduceat((ordered << 32) | index, starts) & 0xFFFFFFFF if len(starts) else index
        out[:, k] = mix(shingle[least] + level[least].astype(np.int64).view(np.uint64) * np.uint64(0x2545F4914F6CDD1D))
    return out


def weighted_jaccard(weights: ShingleWeights, pairs: list[bytes]) -> np.ndarray:
    """Similarity of the first and second text, the third and fourth, and so on."""
    text, shingle, weight = weights.weigh(pairs)
    pair = text // 2
    order = np.lexsort((shingle, pair))
    pair, shingle, weight = pair[order], shingle[order], weight[order]
    both = np.flatnonzero((pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1]))
    shared = np.bincount(pair[both], np.minimum(weight[both], weight[both + 1]), minlength=len(pairs) // 2)
    total = np.bincount(pair, weight, minlength=len(pairs) // 2)
    return shared / np.maximum(total - shared, 1e-300)


def _signatures(docs: DataFrame, weights: ShingleWeights, bands: int, rows: int) -> DataFrame:
    """One row for each different text: its identity, least ``doc_id``, and band buckets (none without words)."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factor = np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            buckets = [[]] * len(batch)
            for first, block in text_blocks(batch["text"]):
                text, shingle, weight = shared.value.weigh(block)
                sample = consistent_samples(text, shingle, weight, bands * rows)
                key = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(sample), 1))
                for r in range(rows):
                    key = key * factor + sample[:, r::rows]
                for i, row in zip(np.unique(text), mix(key).view(np.int64)):
                    buckets[first + i] = row
            yield batch[["doc_id", "text_a", "text_b"]].assign(buckets=buckets)

    return (docs.mapInPandas(sign, "doc_id long, text_a long, text_b long, buckets array<long>")
            .groupBy("text_a", "text_b").agg(F.min("doc_id").alias("id"), F.first("buckets").alias("buckets")))


def _buckets(signatures: DataFrame) -> DataFrame:
    """The texts (``id``) of each bucket that holds two or more, with its size."""
    member = signatures.where("id is not null").select("id", F.explode("buckets").alias("bucket"))
    size = member.groupBy("bucket").agg(F.count("id").alias("size")).where("size > 1")
    return settle(member.join(size, "bucket"), "buckets")


def _candidate_texts(keyed: DataFrame, signatures: DataFrame, member: DataFrame) -> DataFrame:
    """``id`` and ``text`` of each different text in ``member``, once however many rows have it."""
    named = signatures.join(member.select("id").distinct(), "id", "left_semi").select("text_a", "text_b", "id")
    once = keyed.select("text_a", "text_b", "text").dropDuplicates(["text_a", "text_b"])
    return settle(once.join(named, ["text_a", "text_b"]).select("id", "text"), "candidate-texts")


def _ordered(pairs: DataFrame) -> DataFrame:
    """Each pair of ``id`` and ``other`` once, as ``a`` below ``b``."""
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _frequencies(texts: DataFrame, weights: ShingleWeights, cells: int = 1 << 20) -> np.ndarray:
    """In how many of the texts each shingle stands, counted in ``cells`` hash cells."""
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(cells, dtype=np.int64)
        for batch in batches:
            for _, block in text_blocks(batch["text"]):
                total += np.bincount((shared.value.weigh(block)[1] % np.uint64(cells)).astype(np.int64), minlength=cells)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"cell": found, "n": total[found]})

    sums = texts.select("text").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(cells, dtype=np.int64)
    table[sums["cell"].to_numpy(dtype=np.int64)] = sums["n"]
    return table


def _fame(texts: DataFrame, weights: ShingleWeights, frequency: Broadcast) -> DataFrame:
    """How many texts have a shingle of each text, on average.

    In a family of edited copies the original has most: an edit puts shingles
    of its own in the place of common ones.
    """
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, block in text_blocks(batch["text"]):
                text, shingle, weight = shared.value.weigh(block)
                known = frequency.value[(shingle % np.uint64(len(frequency.value))).astype(np.int64)]
                total = np.bincount(text, weight, minlength=len(block))
                yield pd.DataFrame({"id": batch["id"].to_numpy()[first:first + len(block)],
                                    "fame": np.bincount(text, weight * known, minlength=len(block)) / np.maximum(total, 1e-300)})

    return texts.select("id", "text").mapInPandas(rate, "id long, fame double")


def _first_pairs(member: DataFrame, fame: DataFrame, small: int) -> DataFrame:
    """Pairs of texts that share a bucket, enough to link most families.

    Buckets of up to ``small`` texts give all their pairs.  In larger ones,
    every text is paired with two leaders: the one with most ``fame`` (the
    middle of a family of edited copies), and one that a hash picks.  So pairs
    grow with the number of texts, however large a bucket is.
    """
    few = member.where(F.col("size") <= small)
    pairs = few.alias("x").join(few.alias("y"), "bucket").where("x.id < y.id").select("x.id", F.col("y.id").alias("other"))
    many = member.where(F.col("size") > small)
    leaders = (many.join(fame, "id").groupBy("bucket")
               .agg(F.array(F.max(F.struct("fame", -F.col("id")))["col2"] * -1,
                            F.min(F.struct(F.xxhash64("id"), "id"))["id"]).alias("leaders")))
    led = many.join(leaders, "bucket").select("id", F.explode("leaders").alias("other")).where("id != other")
    return _ordered(pairs.union(led))


def _unsettled(member: DataFrame, classes: DataFrame, small: int) -> DataFrame:
    """The texts of larger buckets with several classes; ``minor`` ones lie outside the main class of such a bucket."""
    named = (member.where(F.col("size") > small).join(classes, "id", "left")
             .select("bucket", "id", F.coalesce("class", "id").alias("class")))
    main = (named.groupBy("bucket", "class").agg(F.count("id").alias("n"))
            .groupBy("bucket").agg(F.max_by("class", F.struct("n", "class")).alias("main"), F.count("n").alias("classes"))
            .where("classes > 1"))
    return named.join(main, "bucket").groupBy("id", "class").agg(F.max(F.col("class") != F.col("main")).alias("minor"))


def _remaining_pairs(texts: DataFrame, weights: ShingleWeights, frequency: Broadcast, similarity: float) -> DataFrame:
    """Pairs of unsettled texts in different classes that may be similar; none that is similar is missing.

    With each text's shingles in one order, rare ones first, all that a pair
    shares lies behind its first common shingle.  In both texts, the weight
    from there on must reach the overlap that ``similarity`` asks for, so only
    the rarest shingles of a text can be its first, and passages that many
    texts have give no pairs.  Rarity comes from the table ``frequency``;
    any order would be exact.
    """
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, block in text_blocks(batch["text"]):
                text, shingle, weight = shared.value.weigh(block)
                known = frequency.value[(shingle % np.uint64(len(frequency.value))).astype(np.int64)]
                order = np.lexsort((shingle, known, text))
                text, shingle, weight = text[order], shingle[order], weight[order]
                total = np.bincount(text, weight, minlength=len(block))
                before = np.cumsum(weight) - weight - (np.cumsum(total) - total)[text]
                total = total[text]
                left = total - before + 1e-9 * total  # weight from this shingle on; rounding must not cost a pair
                keep = left >= similarity * total
                row = text[keep] + first
                yield batch[["id", "class", "minor"]].iloc[row].assign(
                    shingle=shingle[keep].view(np.int64), total=total[keep], left=left[keep])

    rows = settle(texts.mapInPandas(rarest, "id long, class long, minor boolean, shingle long, total double, left double"),
                  "rare-shingles")
    x, y = rows.where("minor").alias("x"), rows.alias("y")
    pairs = (x.join(y, "shingle").where("x.class != y.class")
             .where(F.least("x.left", "y.left") >= similarity / (1 + similarity) * (F.col("x.total") + F.col("y.total"))))
    return _ordered(pairs.select("x.id", F.col("y.id").alias("other")))


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, bands: int = 9, rows: int = 3,
                           small: int = 8) -> DataFrame:
    """Group documents whose texts are nearly equal.

    Returns ``doc_id`` and ``class_id``, the least ``doc_id`` of its class,
    for each row of ``docs``.  Texts are linked if the weighted Jaccard
    similarity of their five-word shingles, under TF-IDF weights, is at least
    ``similarity``; classes are the connected components.  Equal texts are
    always in one class, and so are NULL and empty ones.  Candidates share one
    of ``bands`` buckets of ``rows`` consistent weighted samples each, and are
    verified on their whole texts.  Buckets of more than ``small`` texts are
    first linked through leaders; their texts that are still in different
    classes then meet by their rarest shingles, so no link is lost.
    """
    docs = docs.selectExpr("cast(doc_id AS long) AS doc_id", _TEXT)
    weights = fit_weights(docs)
    keyed = docs.withColumns({"text_a": F.xxhash64(F.lit(1), "text"), "text_b": F.xxhash64(F.lit(2), "text")})
    signatures = settle(_signatures(keyed, weights, bands, rows), "signatures")
    member = _buckets(signatures)
    candidates = _candidate_texts(keyed, signatures, member)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = [t for pair in zip(batch["text"], batch["other"]) for t in pair]
            for first, block in text_blocks(both):
                if (first + len(block)) % 2:  # the pair's second text begins the next block
                    block.append(both[first + len(block)].encode())
                if first % 2:  # it was taken already
                    first, block = first + 1, block[1:]
                alike = np.flatnonzero(weighted_jaccard(shared.value, block) >= similarity) + first // 2
                yield batch[["a", "b"]].iloc[alike]

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def linked(pairs: DataFrame) -> DataFrame:
        # Pairs are small, but comparing their texts is not, so they are dealt out to all tasks.
        return (pairs.repartition(tasks, "a", "b").join(candidates.select(F.col("id").alias("a"), "text"), "a")
                .join(candidates.select(F.col("id").alias("b"), F.col("text").alias("other")), "b")
                .select("a", "b", "text", "other").mapInPandas(verify, "a long, b long"))

    crowded = candidates.join(member.where(F.col("size") > small).select("id").distinct(), "id", "left_semi")
    frequency = docs.sparkSession.sparkContext.broadcast(_frequencies(crowded, weights))
    pairs = _first_pairs(member, _fame(crowded, weights, frequency), small)
    first = components(settle(linked(pairs), "near-duplicate-links"))
    unsettled = _unsettled(member, first.select(F.col("a").alias("id"), F.col("b").alias("class")), small)
    texts = settle(unsettled.join(candidates, "id"), "unsettled-texts")
    rest = _remaining_pairs(texts, weights, frequency, similarity)
    classes = (components(settle(first.union(linked(rest)), "near-duplicate-links"))
               .select(F.col("a").alias("id"), F.col("b").alias("class")))
    named = (signatures.select("text_a", "text_b", "id").join(classes, "id", "left")
             .select("text_a", "text_b", F.coalesce("class", "id").alias("class_id")))
    return keyed.select("doc_id", "text_a", "text_b").join(named, ["text_a", "text_b"]).select("doc_id", "class_id")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
