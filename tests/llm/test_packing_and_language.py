import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from salarium.llm.language import fit_languages, identify_language
from salarium.llm.packing import best_fit_runs, default_tokenizer, packed_documents, token_pieces
from salarium.llm.tokens import Encoder


def test_encoder_gives_the_tokenizers_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    encoder = Encoder(default_tokenizer(), cache_words=5)
    rng = random.Random(1)
    parts = ["the", "It's", " ", "  ", "\n", "\n\n", "\t", "naïve", "12", "x1", "...", "'s", "日本語", "🙂", "<|endoftext|>", "é", " ", "\r\n"]
    for text in ["", " a", "a ", "\na", *["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(2000)]]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_runs_place_like_piecewise_best_fit():
    rng = random.Random(2)
    for _ in range(100):
        lengths = sorted(rng.choices(range(1, 31), k=rng.randint(1, 80)), reverse=True)
        gaps = []
        for n in lengths:
            fitting = [g for g in gaps if g >= n]
            gaps.append((gaps.pop(gaps.index(min(fitting))) if fitting else 30) - n)
        assert best_fit_runs(Counter(lengths), 30)[1] == len(gaps)


def test_packed_documents(spark):
    texts = [None, "", "word " * 300, *[f"text number {i} " * (i % 9) for i in range(60)]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    sequences, pieces = defaultdict(dict), defaultdict(int)
    for r in packed_documents(docs, capacity=50).collect():
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"] and len(part) == r["length"]
        assert r["length"] == 50 or r["piece"] == 0
        sequences[r["sequence_id"]][r["offset"]] = r["length"]
        pieces[r["doc_id"]] += r["length"]
    assert pieces == {i: len(x) for i, x in ids.items()}
    for parts in sequences.values():
        end = 0
        for offset in sorted(parts):
            assert offset == end
            end += parts[offset]
        assert end <= 50
    assert token_pieces(docs.limit(0), default_tokenizer()).count() == 0
    assert packed_documents(docs.limit(0)).count() == 0


def test_language_of_held_out_texts(spark):
    words = {"en": "the cat and this dog with those thoughts", "fr": "les chats où être déjà voilà le chien", "de": "über die straße und nicht größer"}
    rng = random.Random(4)
    rows = [(lang, " ".join(rng.choices(w.split(), k=20))) for lang, w in words.items() for _ in range(30)]
    model = fit_languages(spark.createDataFrame([*rows, (None, "x"), ("en", None)], "lang string, text string"))
    texts = [*rows, ("und", None), ("und", ""), ("und", "12 !?"), ("en", "the dog " * 100_000), ("de", "STRASSE ÜBER")]
    found = identify_language(spark.createDataFrame(texts, "score string, text string"), model).collect()
    assert Counter(r["lang_pred"] for r in found) == Counter(lang for lang, _ in texts)
    assert all(0 <= r["score"] <= 1 and (r["score"] > 0.5 or r["lang_pred"] == "und") for r in found)
    nothing = fit_languages(spark.createDataFrame([], "lang string, text string"))
    assert identify_language(spark.createDataFrame(texts, "lang string, text string"), nothing).select("lang_pred").distinct().collect() == [("und",)]


def test_pieces_must_fit(spark):
    from salarium.llm.packing import pack
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), capacity=8)
