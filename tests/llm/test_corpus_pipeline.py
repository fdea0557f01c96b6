"""Stages of the corpus pipeline on small tables with missing ids, repeated rows and no rows."""

import random

import pytest

from corpus_pipeline import STAGES, cut_repeated_passages, drop_leaked_benchmarks, keep_known_languages, keep_one_of_each_class

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 7))) for _ in range(n))


@pytest.fixture()
def folder(spark, tmp_path):
    spark.createDataFrame([(1, prose(99, 40))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)


def test_one_document_of_each_class_stays(spark, folder):
    rows = [(None, prose(1)), (None, prose(2)), (7, prose(3)), (7, prose(3)), (8, prose(3) + " more"), (9, prose(4)), (10, prose(4)), (11, None), (12, "")]
    docs = frame(spark, rows)
    kept = [r["text"] or "" for r in keep_one_of_each_class(spark, docs, folder).collect()]
    assert sorted(t[:60] for t in kept) == sorted(["", *(prose(i)[:60] for i in range(1, 5))])


def test_leaked_documents_go_whatever_their_id(spark, folder):
    leak = prose(5) + " " + prose(99, 40) + " " + prose(6)
    docs = frame(spark, [(None, leak), (None, prose(7)), (3, leak), (3, leak), (4, prose(8)), (4, prose(8)), (5, None)])
    kept = drop_leaked_benchmarks(spark, docs, folder).collect()
    assert sorted((str(r["doc_id"]), r["text"] or "") for r in kept) == sorted([("None", prose(7)), ("4", prose(8)), ("4", prose(8)), ("5", "")])


def test_other_stages_on_odd_rows(spark, folder):
    docs = frame(spark, [(i, prose(i)) for i in range(20, 30)] + [(None, prose(30)), (31, None), (20, prose(20))])
    known = keep_known_languages(spark, docs, folder)
    assert known.columns == docs.columns and known.where("text IS NULL").count() == 0 and known.count() == 12
    assert {r["doc_id"]: r["text"] for r in cut_repeated_passages(spark, docs, folder).collect()}[None] == prose(30)


def test_no_documents(spark, folder):
    empty = frame(spark, [(1, "x")]).limit(0)
    for name, stage in STAGES:
        assert stage(spark, empty, folder).count() == 0, name
