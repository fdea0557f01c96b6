"""Shards of nearly equal bytes that keep copies together."""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.ranking import number_within
from salarium.llm.storage import settle


def difference(lots: np.ndarray) -> np.ndarray:
    """Combine partial partitions into one by the largest differencing method.

    ``lots`` has a row for each partial partition, with the sums of its lots.
    The two partitions with the largest spread between their lots are joined
    again and again, the largest lot of one with the smallest of the other.
    Returns the final lot of each lot, in the shape of ``lots``.
    """
    n, k = lots.shape
    out = np.zeros((n, k), dtype=np.int64)
    if not n:
        return out
    order = np.argsort(-lots, axis=1, kind="stable")
    sums = list(np.take_along_axis(lots, order, axis=1))
    heap = [(int(s[-1] - s[0]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    joined = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = sums[a] + sums[b][::-1]
        by = np.argsort(-total, kind="stable")
        sums[a] = sums[b] = None
        joined.append((a, b, by.astype(np.int32)))
        total = total[by]
        heapq.heappush(heap, (int(total[-1] - total[0]), len(sums)))
        sums.append(total)
    final = {len(sums) - 1: np.arange(k)}
    for node in range(len(sums) - 1, n - 1, -1):
        a, b, by = joined[node - n]
        lot = np.empty(k, dtype=np.int64)
        lot[by] = final.pop(node)
        final[a], final[b] = lot, lot[::-1]
    for i, lot in final.items():
        out[i, order[i]] = lot
    return out


def balance_bytes(docs: DataFrame, shards: int = 24, overhead: int = 8, bundles: int = 100) -> DataFrame:
    """Deal documents into ``shards`` of nearly equal bytes; equal texts stay together.

    A document counts its UTF-8 bytes (NULL: none) plus ``overhead``.  Returns
    ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (from 0,
    without gaps in a shard) for each row.  NULL and empty texts count as equal.

    Groups of equal texts are dealt by a hash into ``bundles`` bundles for
    each shard, but a group as large as a mean bundle is one of its own.  So at
    most twice ``shards`` x ``bundles`` sizes travel to the driver, which
    partitions them by differencing.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select("doc_id", (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"),
                        F.xxhash64(F.lit(1), text).alias("text_a"), F.xxhash64(F.lit(2), text).alias("text_b"))
    mean = (keyed.agg(F.sum("size")).first()[0] or 0) / (shards * bundles)
    large = F.col("bytes") >= mean
    groups = (keyed.groupBy("text_a", "text_b").agg(F.sum("size").alias("bytes"))
              .withColumns({"bundle_a": F.when(large, F.col("text_a")).otherwise(F.pmod("text_a", F.lit(shards * bundles))),
                            "bundle_b": F.when(large, F.col("text_b")).otherwise(0)}))
    sums = groups.groupBy("bundle_a", "bundle_b").agg(F.sum("bytes").alias("bytes")).toPandas()
    sums = sums.sort_values(["bytes", "bundle_a", "bundle_b"], ignore_index=True)
    lots = np.zeros((len(sums), shards), dtype=np.int64)
    lots[:, 0] = sums["bytes"]
    homes = spark.createDataFrame(sums[["bundle_a", "bundle_b"]].assign(shard=difference(lots)[:, 0]),
                                  "bundle_a long, bundle_b long, shard int")
    dealt = groups.join(F.broadcast(homes), ["bundle_a", "bundle_b"]).select("text_a", "text_b", "shard")
    placed = keyed.join(dealt, ["text_a", "text_b"]).select("doc_id", "size", "text_crc32", "shard")
    return number_within(settle(placed, "sharded"), "shard", ["doc_id", "text_crc32"], "slot")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (balance_bytes(docs).withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
