import random

import numpy as np

from salarium.llm import near_duplicates
from salarium.llm.components import components
from salarium.llm.near_duplicates import ShingleWeights, consistent_samples, near_duplicate_classes, weighted_jaccard
from salarium.llm.storage import settle


def prose(rng, words):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(words))


def test_samples_agree_as_often_as_texts_are_similar():
    rng = random.Random(3)
    words = prose(rng, 400).split()
    texts = [" ".join(words).encode(), " ".join(words[:300] + prose(rng, 100).split()).encode()]
    weights = ShingleWeights(np.linspace(1, 5, 64))
    samples = consistent_samples(*weights.weigh(texts), 2000)
    assert abs((samples[0] == samples[1]).mean() - weighted_jaccard(weights, texts)[0]) < 0.05


def test_classes(spark):
    rng = random.Random(5)
    base = prose(rng, 200).split()
    edited = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 200, 10)]
    alone = [prose(rng, n) for n in (1, 3, 60, 3000)]
    texts = edited + [" ".join(base)] + alone + [None, "", None] + alone[2:3] * 3
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, class_id int")
    found = dict(near_duplicate_classes(docs).collect())
    assert found == {i: 0 if i < 21 else 25 if texts[i] in (None, "") else texts.index(texts[i]) for i in range(len(texts))}


def test_crowded_buckets_lose_no_link(spark):
    rng = random.Random(7)
    common, texts = prose(rng, 150).split(), []
    for _ in range(40):  # 40 pairs share a long passage; only the two texts of a pair are similar
        own = prose(rng, 50).split()
        texts += [common + own, common + own[:-1] + ["changed"]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = dict(near_duplicate_classes(docs, bands=30, rows=1, small=2).collect())
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_copies_do_not_multiply_comparisons(spark, monkeypatch):
    links = []

    def counted(frame, label):
        frame = settle(frame, label)
        if label == "near-duplicate-links":
            links.append(frame.count())
        return frame

    monkeypatch.setattr(near_duplicates, "settle", counted)
    words = prose(random.Random(11), 200).split()
    docs = spark.createDataFrame([(i % 2, " ".join(words + ["more"] * (i % 2))) for i in range(120)], "doc_id long, text string")
    assert [tuple(r) for r in near_duplicate_classes(docs).collect()].count((1, 0)) == 60
    assert links == [1, 1]


def test_the_original_is_most_typical_of_its_family(spark):
    rng = random.Random(13)
    base = prose(rng, 200).split()
    family = [[*base[:i], "edit" + str(i), *base[i + 1:]] for i in range(0, 200, 4)] + [base]
    texts = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(family)], "id long, text string")
    weights = ShingleWeights(np.ones(64))
    frequency = spark.sparkContext.broadcast(near_duplicates._frequencies(texts, weights))
    assert max((r["fame"], r["id"]) for r in near_duplicates._fame(texts, weights, frequency).collect())[1] == 50


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(50, i) for i in range(60, 90)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 100 for i in range(101, 141)} | {i: 50 for i in range(60, 90)}
