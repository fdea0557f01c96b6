"""Web archives: a deterministic sharded writer, and a reader."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.sources.tables import shared_dir

MANIFEST = "file string, shard int, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(fields: dict[str, str | None], block: bytes) -> bytes:
    """One record, compressed on its own so that readers can seek to it."""
    lines = ["WARC/1.1", *[f"{k}: {v}" for k, v in fields.items() if v is not None], f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page_id: str | None, url: str | None, html: str, refers_to: str | None, date: str) -> bytes:
    """The response record of a page or, if ``refers_to`` names another page, a revisit record without payload."""
    payload = html.encode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block += b"" if revisit else payload
    return _record({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(url.split()),
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": _REVISIT if revisit else None,
        "WARC-Payload-Digest": "sha1:" + _digest(payload),
        "WARC-Block-Digest": "sha1:" + _digest(block),
        "Content-Type": "application/http;msgtype=response",
    }, block)


class _Roll:
    """Archive files of one shard, each written under a temporary name and renamed when complete."""

    def __init__(self, folder: str, shard: int, limit: int, date: str):
        self.fs, self.folder = FileSystem.from_uri(folder)
        self.shard, self.limit, self.date, self.number = shard, limit, date, 0
        self.stream = None

    def write(self, record: bytes) -> Iterator[tuple]:
        """Add a record; yields the file's manifest row when it is full."""
        if self.stream is None:
            self.name = f"{self.shard:06d}-{self.number:06d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.stream = self.fs.open_output_stream(self.temporary, compression=None)
            self.records, self.bytes, self.sum = 0, 0, hashlib.sha256()
            self._put(_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:file:{self.name}>", "WARC-Date": self.date,
                               "WARC-Filename": self.name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
        self._put(record)
        self.records += 1
        if self.bytes >= self.limit:
            yield self.close()

    def _put(self, data: bytes) -> None:
        self.stream.write(data)
        self.sum.update(data)
        self.bytes += len(data)

    def close(self) -> tuple:
        self.stream.close()
        self.fs.move(self.temporary, f"{self.folder}/{self.name}")
        self.stream, self.number = None, self.number + 1
        return self.name, self.shard, self.records, self.bytes, self.sum.hexdigest()


def _shard_of(pages: DataFrame, shard_bytes: int) -> tuple[Column, int]:
    """The shard of each page: ranges of ``page_id`` with about ``shard_bytes`` of payload each.

    The bounds are quantiles of the ids whose hash is small, so the same pages
    always give the same shards, however the table is partitioned.
    """
    rows, size = pages.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("html")), F.lit(0))).first()
    shards = max(1, -(-size // shard_bytes))
    share = min(1.0, 200 * shards / max(rows, 1))
    ids = sorted(r[0] for r in pages.where("page_id is not null")
                 .where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < share * (1 << 30)).select("page_id").collect())
    bounds = [ids[len(ids) * i // shards] for i in range(1, shards)] if ids else []
    # A page lies in the shard whose number is the count of bounds at or below its id.
    above = F.filter(F.array(*map(F.lit, bounds)).cast("array<long>"), lambda b: b <= F.col("page_id"))
    return F.greatest(F.size(above), F.lit(0)), shards


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0, shard_bytes: int = 32 << 20,
                   file_bytes: int = 16 << 20, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) and return the manifest.

    Pages are split into ranges of ``page_id`` and sorted; a new file begins
    when one has ``file_bytes`` compressed.  Of pages with equal payloads of at
    least ``revisit_bytes``, the one with the largest id keeps the payload and
    the others refer to it; rows that repeat that id all keep it.  A NULL html
    is an empty payload; a page without id refers to the others if any has one.

    The same pages always give the same files.  A file gets its name when it
    is complete, and counts only if the manifest in ``folder`` names it, which
    is written last; so what a lost task leaves behind is never read.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    shard, shards = _shard_of(pages, shard_bytes)
    pages = pages.withColumns({"digest": F.sha1(F.col("html").cast("binary")), "shard": shard})
    large = pages.where(F.octet_length("html") >= revisit_bytes).select("shard", "page_id", "digest")
    keepers = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    marks = (large.join(keepers.drop("n"), "digest").where("refers_to > coalesce(page_id, refers_to - 1)")
             .select("shard", "page_id", "digest", "refers_to").distinct())
    # A mark sorts before the page that it turns into a revisit, so payloads are shuffled once.
    rows = (pages.withColumn("refers_to", F.lit(None).cast("long")).withColumn("page", F.lit(True))
            .unionByName(marks.withColumn("page", F.lit(False)), allowMissingColumns=True)
            .repartitionById(shards, F.col("shard").cast("int"))
            .sortWithinPartitions("shard", "page_id", "digest", "page", "url")
            .select("shard", F.col("page_id").cast("string"), "digest", F.col("refers_to").cast("string"), "page", "url", "html"))
    files = FileSystem.from_uri(folder)
    files[0].create_dir(files[1], recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        roll, mark, done = None, None, []
        for batch in batches:
            for shard, page_id, digest, refers_to, page, url, html in batch.itertuples(index=False, name=None):
                if not page:
                    mark = (page_id, digest), refers_to
                    continue
                if roll is None or roll.shard != shard:
                    if roll and roll.stream:
                        done.append(roll.close())
                    roll = _Roll(folder, shard, file_bytes, date)
                target = mark[1] if mark and mark[0] == (page_id, digest) else None
                done.extend(roll.write(page_record(page_id, url, html, target, date)))
        if roll and roll.stream:
            done.append(roll.close())
        yield pd.DataFrame(done, columns=[c.split()[0] for c in MANIFEST.split(", ")])

    manifest = f"{folder}/manifest"
    rows.mapInPandas(write, MANIFEST).write.parquet(manifest)
    return spark.read.schema(MANIFEST).parquet(manifest)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed archive."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('WARC-Record-ID')} has a wrong length")
        yield fields, block


def read_archives(folder: str, spark: SparkSession, payloads: bool = False) -> DataFrame:
    """The page records of the archives that the manifest in ``folder`` names, with checked digests.

    Returns ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` (of
    the full payload, also for revisits), ``record_type``, ``refers_to`` and,
    if ``payloads``, the payload that the record itself holds.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    schema = RECORDS + (", payload binary" if payloads else "")

    def number(urn: str | None) -> int | None:
        digits = (urn or "")[len("<urn:page:"):-1]
        return int(digits) if digits else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, path = FileSystem.from_uri(folder)
        names = [c.split()[0] for c in schema.split(", ")]
        for name in (n for batch in batches for n in batch["file"]):
            rows = []
            with fs.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                for fields, block in parse_records(stream):
                    if fields["WARC-Type"] == "warcinfo":
                        continue
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(head.rpartition(b"Content-Length: ")[2])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    revisit = fields["WARC-Type"] == "revisit"
                    if not revisit and (len(payload), _digest(payload)) != (size, digest):
                        raise ValueError(f"{name}: the payload of {fields['WARC-Record-ID']} is damaged")
                    rows.append((number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), size, digest,
                                 fields["WARC-Type"], number(fields.get("WARC-Refers-To")), payload)[:len(names)])
                    if len(rows) >= (100 if payloads else 10_000):
                        yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows = []
            yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    return manifest.select("file").repartition(max(1, manifest.count())).mapInPandas(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and read the archives back."""
    folder = shared_dir(spark, f"archives-{uuid.uuid4().hex}")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(folder, spark)
