import base64
import hashlib
import itertools
from collections import defaultdict

import numpy as np

from salarium.llm.sharding import balance_bytes, difference
from salarium.llm.warc import read_archives, write_archives

PAGES = [(1, "http://a.example/ b", "<p>one</p>"), (5, None, "<p>one</p>"), (3, "u", "<p>one</p>"), (5, "again", "<p>one</p>"),
         (2, "u", None), (4, "u", ""), (6, "é", "WARC/1.1\r\n\r\né"), (None, "u", "alone"), (None, "u", "<p>one</p>"), (7, "x", "long " * 50_000)]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, shard string")
    folders = [str(tmp_path / n) for n in "ab"]
    sums = [sorted(map(tuple, write_archives(pages.repartition(n), f, shard_bytes=200, file_bytes=300).collect()))
            for n, f in zip((1, 5), folders)]
    assert sums[0] == sums[1] and len(sums[0]) > 2
    found = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"] or 0, r["payload_bytes"], r["payload_digest"])
                   for r in read_archives(folders[0], spark).collect())
    refers = {0: 5, 1: 5, 3: 5, 2: 4}
    assert found == sorted((i or 0, "revisit" if (i or 0) in refers and h != "alone" else "response",
                            refers.get(i or 0, 0) if h != "alone" else 0, len((h or "").encode()), digest(h)) for i, _, h in PAGES)
    payloads = {bytes(r["payload"]).decode() for r in read_archives(folders[0], spark, payloads=True).collect()}
    assert payloads == {h or "" for _, _, h in PAGES}


def test_small_payloads_and_empty_table(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "a"), revisit_bytes=1000)
    assert read_archives(str(tmp_path / "a"), spark).where("record_type = 'revisit'").count() == 0
    write_archives(pages.limit(0), str(tmp_path / "b"))
    assert read_archives(str(tmp_path / "b"), spark).count() == 0


def test_differencing():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 1000, 300)
    lots = np.zeros((300, 4), dtype=np.int64)
    lots[:, 0] = sizes
    sums = np.bincount(difference(lots)[:, 0], sizes, minlength=4)
    assert np.ptp(sums) <= 4
    lots = rng.integers(0, 50, (5, 3))
    final = difference(lots)
    assert all(sorted(row) == [0, 1, 2] for row in final)
    best = min(np.ptp(sum(r[list(p)] for r, p in zip(lots, ps))) for ps in itertools.product(itertools.permutations(range(3)), repeat=5))
    assert np.ptp(np.bincount(final.ravel(), lots.ravel())) <= best + 10


def test_shards(spark):
    texts = [None, "", None, *[f"text {i} " * (i % 13) for i in range(400)], *["copy " * 9] * 30]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    slots, sizes, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in balance_bytes(docs, 6).collect():
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
        homes[texts[r["doc_id"]] or ""].add(r["shard"])
        assert r["size"] == len(texts[r["doc_id"]] or "") + 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == len(texts)
    assert all(len(h) == 1 for h in homes.values())
    assert max(sizes.values()) - min(sizes.values()) < 100
    assert balance_bytes(docs.limit(0)).count() == 0
