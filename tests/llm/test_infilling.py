import hashlib
import random

from pyspark.sql import functions as F

from salarium.llm.infilling import FORMS, PieceTable, arranged, fill_in_middle, read_back, restored_sha256


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_pieces_match_slices_of_the_text():
    rng = random.Random(3)
    for _ in range(500):
        text = "".join(rng.choice("aé<PSM>𝄞\n") for _ in range(rng.randint(0, 12)))
        first, second = sorted(rng.randint(0, len(text)) for _ in range(2))
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        for form, output in (("psm", f"<P>{prefix}<S>{suffix}<M>{middle}"), ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}")):
            table = arranged(text, first, second, form)
            assert "".join(table) == output and table.sha256() == sha(output)
            assert list(table.restore(FORMS[form]))[:3] == [prefix, middle, suffix]
            if not any(s in text for s in ("<P>", "<S>", "<M>")):
                assert "".join(read_back(output, form)) == text


def test_cut_leaves_the_buffers_alone():
    table = PieceTable.of("abc").append("def").cut(4)
    assert list(table) == ["abc", "d", "ef"] and table.buffers == ("abc", "def")
    assert list(PieceTable.of("").cut(0)) == ["", ""]


def test_documents_are_restored(spark):
    texts = {1: None, 2: "", 3: "a <S> b", 4: "long é " * 300_000} | {i: f"text {i} with a few words 𝄞" for i in range(5, 400)}
    rows = [(i, t, "x", 7) for i, t in texts.items()] + [(9, texts[9], "y", 8), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    made = fill_in_middle(docs).withColumn("restored", restored_sha256(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(rows)
    for row in made:
        text = ("no id" if row["doc_id"] is None else texts[row["doc_id"]]) or ""
        h = [int(sha(f"1:{'' if row['doc_id'] is None else row['doc_id']}")[i:i + 8], 16) for i in range(0, 32, 8)]
        first, second = sorted(x % (len(text) + 1) for x in h[:2])
        form = "plain" if not text or "<S>" in text or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        assert row["form"] == form and row["n"] == len(text) and row["restored"] == sha(text) and row["output_sha256"] == sha(row["output"])
        assert (row["prefix_chars"], row["middle_chars"]) == ((None, None) if form == "plain" else (first, second - first))
    assert {row["form"] for row in made} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
