"""From raw documents to packed training sequences.

Each stage takes all documents that its predecessor kept and returns them
with the columns of ``documents``; the last returns the packed pieces.
Stages are written as Parquet in between, so each can be rerun alone and a
lost executor never costs more than its own stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.decontamination import find_leaks
from salarium.llm.exact_repeats import kept_text, remove_repeats
from salarium.llm.language import fit_languages, identify_language
from salarium.llm.near_duplicates import near_duplicate_classes
from salarium.llm.packing import packed_documents
from salarium.llm.storage import settle


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in missing ``lang`` values."""
    found = identify_language(docs, fit_languages(docs)).where("lang_pred != 'und' AND score >= 0.5")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def text_id() -> Column:
    """A number for each text: document ids may be missing or repeated.  Different texts share one about once in 10**19 pairs."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates; a repeated row is a duplicate too."""
    classes = near_duplicate_classes(docs.select(text_id().alias("doc_id"), "text"))
    kept = classes.where("doc_id = class_id").select(F.col("doc_id").alias("_text_id")).distinct()
    return docs.withColumn("_text_id", text_id()).dropDuplicates(["_text_id"]).join(kept, "_text_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove 200-byte strings that stand in more than one place from the texts."""
    return (remove_repeats(docs).withColumn("text", kept_text(F.col("kept")))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = find_leaks(docs.select(text_id().alias("doc_id"), "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    leaked = leaks.select(F.col("doc_id").alias("_text_id")).distinct()
    return docs.withColumn("_text_id", text_id()).join(leaked, "_text_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 2048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_class),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
