import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from salarium.llm.exact_repeats import Anchors, remove_repeats
from salarium.llm.suffixes import Texts, shared_with_neighbour, suffix_array


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("a\0é", max_size=40).map(str.encode), max_size=6))
def test_suffix_array_is_sorted(strings):
    texts = Texts(strings)
    suffixes = [(s[i:], n, i) for n, s in enumerate(strings) for i in range(len(s) + 1)]
    expected = [texts.starts[n] + i for _, n, i in sorted(suffixes)]
    order = suffix_array(texts)
    assert order.tolist() == expected
    windows = [s[i:i + 5] for s in strings for i in range(len(s) - 4)]
    shared = shared_with_neighbour(texts, order, 5)
    assert shared[texts.rest >= 5].tolist() == [windows.count(w) > 1 for w in windows]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("abc", max_size=60).map(str.encode), min_size=1, max_size=5))
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(texts):
    anchors, seen = {}, []
    for text, start, count, anchor in zip(*Anchors(texts, 12).runs()):
        for at in range(start, start + count):
            seen.append((text, at))
            assert anchors.setdefault(texts[text][at:at + 12], anchor) == anchor
    places = list(zip(*Anchors(texts, 12).places()))
    for n, text in enumerate(texts):
        for at in range(len(text) - 11):
            if text.find(text[at:at + 12], at + 1) >= 0:
                assert places.count((n, anchors[text[at:at + 12]])) > 1
    assert sorted(seen) == [(n, i) for n, t in enumerate(texts) for i in range(len(t) - 11)]


def brute_force(texts, length):
    places = {}
    data = [(t or "").encode() for t in texts]
    for n, text in enumerate(data):
        for i in range(len(text) - length + 1):
            places.setdefault(text[i:i + length], []).append((n, i))
    gone = [np.zeros(len(t), bool) for t in data]
    for found in places.values():
        if len(found) > 1:
            for n, i in found:
                gone[n][i:i + length] = True
    return [(len(t), int(g.sum()), int((np.diff(g.astype(int), prepend=0) == 1).sum()),
             hashlib.sha256(np.frombuffer(t, np.uint8)[~g].tobytes()).hexdigest()) for t, g in zip(data, gone)]


def test_matches_brute_force(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdéñ ") for _ in range(rng.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(12) for _ in range(6)]
    texts = [None, "", "x", "ab" * 100, "ab" * 90, prose(5) * 3]
    for _ in range(60):
        parts = [prose(rng.randint(0, 15)) for _ in range(3)]
        texts.append(rng.choice(passages).join(parts) if rng.random() < 0.6 else "".join(parts))
    texts += texts[10:14] + texts[10:11] * 5
    docs = spark.createDataFrame([(i, t, "extra", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_bytes string, copies int")
    rows = remove_repeats(docs, 40).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows] == brute_force(texts, 40)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
