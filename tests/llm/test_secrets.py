import hashlib
import random
import re
from collections import defaultdict

from salarium.llm.secrets import find_secrets, secret_report

ASSIGN = re.compile(r"""((?:(?i:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
KINDS = [("assign", ASSIGN, 2, 12), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16)]
WORD = re.compile("[A-Za-z0-9_-]+")


def base(text):
    return sorted((m.start(), rank, m.end(), kind, m[group]) for rank, (kind, pattern, group, least) in enumerate(KINDS)
                  for m in pattern.finditer(text) if len(m[group]) >= least)


def report(rows, few=5):
    owners = defaultdict(set)
    words = {}
    for i, (doc, text, owner) in enumerate(rows):
        words[i] = [(m.start(), 3, m.end(), "word", m[0]) for m in WORD.finditer(text or "")
                    if len(m[0]) >= 20 and re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])]
        for *_, value in words[i] + base(text or ""):
            owners[value].add(owner or f"repository {doc}")
    out = []
    for i, (doc, text, _) in enumerate(rows):
        known = base(text or "")
        more = [w for w in words[i] if len(owners[w[4]]) < few and not any(k[0] < w[2] and w[0] < k[2] for k in known)]
        write = lambda found: ",".join(f"{s[3]}:{s[0]}:{s[2]}" for s in sorted(found))
        counts = [sum(s[3] == kind for s in known) for kind, *_ in KINDS]
        out.append((doc, *counts, hashlib.sha256(write(known).encode()).hexdigest(), write(known + more)))
    return sorted(out, key=str)


# Parts of texts made up for the test; none is a real credential.
PARTS = ["token=secret: abcdefghijklmn", "API_KEY = 'abc.def/ghi+jkl'", "Password:short", "passwd\"  : \"0123456789abcdef", "AKIAAKIA", "AKIA" + "B7" * 8,
         "deadbeef" * 3, "DEADBEEF" * 3, "0123456789abcde", "ghp_" + "x1" * 10, "copied_example_key_12345", "only_letters_in_a_long_word", "é𝄞", " ", "\n", "x", "-", "ſecret=abcdefghijklmnop"]


def test_reports_match_python(spark):
    rng = random.Random(4)
    rows = [(i, "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 9))), rng.choice(["a", "b", "c", "d", "e", "f", None])) for i in range(500)]
    rows += [(1, None, "a"), (None, "token = abcdefabcdefabcdef", None), rows[7], (600, "é " * 200_000 + PARTS[6], "b")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, source string, hash string")
    assert sorted(map(tuple, secret_report(docs).collect()), key=str) == report(rows)
    assert secret_report(docs.limit(0)).count() == 0


def test_copied_examples_are_told_from_live_secrets(spark):
    """Both tokens are made up; one stands with six owners, the other in six repositories of one owner."""
    rows = [(i, "see sk_live_0123456789example and " + ("token=abcdefghijkl0001" if i < 6 else ""), f"o{i}" if i < 6 else "p") for i in range(12)]
    rows += [(20 + i, "sk_live_9876543210private", "q") for i in range(6)]
    _, secrets = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = {(s["kind"], s["repositories"], s["owners"], s["live"]) for s in secrets.collect()}
    assert found == {("assign", 6, 6, False), ("word", 6, 1, True)}
