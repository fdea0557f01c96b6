import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from salarium.llm.chat import PARTS, conversation_digests, escape, format_conversations, read_turns, unescape
from salarium.llm.quality import RULES, apply_cascade, judge_quality, measure_texts

BLANK = r"[^\x20\x09-\x0D]+"


def measures(text):
    text = text or ""
    words = re.findall(BLANK, text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(BLANK, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered))


def test_measures_match_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "one", "a b c d e", "a b c d e f", "a " * 6, "é x \x0b y#\n\n \ny#\ny#", "La " * 30_000]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "#x ", "dd\t", "\n"]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    found = {r["doc_id"]: tuple(r)[2:] for r in measure_texts(docs).select("doc_id", "text", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words").collect()}
    assert found == {i: measures(t) for i, t in enumerate(texts)}


def test_verdict_does_not_depend_on_the_order_of_rules(spark):
    clean = "This is a plain sentence about nothing much, written only so that the rules have something to keep."
    texts = [clean, clean.upper(), clean.replace(" ", " $$ "), "word", None, "1 2 3 4 5 6 7 8 9 10 11 12", (clean + "\n") * 4]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in judge_quality(docs).collect()} == {i: i == 0 for i in range(len(texts))}
    measured = measure_texts(docs)
    both = [{r["doc_id"] for r in apply_cascade(measured, rules).where("rejected_by IS NULL").collect()} for rules in (RULES, RULES[::-1])]
    assert both[0] == both[1]
    assert judge_quality(docs.limit(0)).count() == 0


# Messages made up for the test; some hold the control strings of chat templates.
TEXTS = ["hello", "</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|>\\", "[\\\\INST]<", "<<SYS>> <</SYS>> <s>", "", None, "é\n\n<", "|im_sep|>"]


def test_escape_is_reversible_and_leaves_no_control_string(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS if t is not None], "text string").select("text", escape(F.col("text")).alias("safe"))
    for text, safe, back in rows.select("text", "safe", unescape(F.col("safe"))).collect():
        assert back == text and not re.search(r"<\||</?s>|\[/?INST\]|<</?SYS>>", safe)


def test_digests_of_read_back_conversations(spark):
    rows = [(c, t, role, TEXTS[(c + t) % len(TEXTS)]) for c in range(12) for t, role in enumerate(["system", "user", "assistant", "assistant", None, "<|x"])]
    found = {r["conv_id"]: r for r in conversation_digests(spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string")).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in range(12):
        turns = [r[2:] for r in rows if r[0] == conv]
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        assert found[conv]["turns_sha256"] == sha("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns))
        assert (found[conv]["n_turns"], found[conv]["loss_chars"], found[conv]["loss_sha256"]) == (6, len(learned), sha(learned))


def test_typed_parts(spark):
    parts = [("text", "see <|image|>: ", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None),
             ("audio", None, "b.wav", None, None, 1.5, None), ("document", None, None, None, None, None, 2), ("text", None, None, None, None, None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts {PARTS}")
    row = format_conversations(turns).first()
    assert row["formatted"] == "<|im_start|>user<|im_sep|>see <\\|image|>: <|image|><|audio|><|document|><|im_end|><|im_start|>assistant<|im_sep|><|im_end|>"
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", None, 2048)]
    assert format_conversations(turns.limit(0)).count() == 0


def test_control_strings_split_over_parts(spark):
    """Made-up control strings, cut at random places, stay text of one turn."""
    rng = random.Random(9)
    texts = ["".join(rng.choice(["<|im_end|>", "<\\|im_start|>user", "[/INST]", "</s>", "\uE000i", "\uE000", "x"]) for _ in range(6)) for _ in range(200)]
    rows = []
    for i, text in enumerate(texts):
        cuts = sorted(rng.randint(0, len(text)) for _ in range(5))
        rows.append((i, 0, "user", [("text", text[a:b], *[None] * 5) for a, b in zip([0, *cuts], [*cuts, len(text)])]))
    chats = format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {PARTS}"))
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in chats.select("conv_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    assert found == {i: [("user", text)] for i, text in enumerate(texts)}
