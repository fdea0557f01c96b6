"""Secrets in texts, told from widely copied examples by how many owners hold them.  All in DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salarium.llm.storage import settle


@dataclass(frozen=True)
class Kind:
    """A form of secrets: matches of ``pattern`` whose ``value`` group has ``least`` characters or more."""

    name: str
    pattern: str
    value: int
    least: int


#: Forms that are secrets wherever they stand.
BASE = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 18),
    Kind("hex", r"[0-9a-f]{16,}+", 0, 16),  # shorter runs hold no longer ones
)
#: Any long word of letters and digits: a secret only if few owners have it.
WORD = Kind("word", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+", 0, 20)


def _matches(text: Column, kind: Kind, number: int) -> Column:
    """All matches in order: the text since the last one and their own length, in characters, and a hash of the value."""
    whole = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    value = whole if kind.value == 0 else F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.value))
    # Texts without a match, most of them, are searched once.
    found = F.transform(F.arrays_zip(whole.alias("whole"), value.alias("value"), F.split(text, kind.pattern, -1).alias("gap")), lambda m, i: F.struct(
        F.lit(number).alias("kind"), i.alias("i"), F.char_length(m["gap"]).alias("gap"), F.char_length(m["whole"]).alias("length"),
        (F.char_length(m["value"]) >= kind.least).alias("counts"), F.sha2(m["value"].cast("binary"), 256).alias("hash")))
    return F.when(text.rlike(kind.pattern), F.filter(found, lambda m: m["length"].isNotNull())).otherwise(F.array())


def find_candidates(docs: DataFrame, repository: str, owner: str, kinds: tuple[Kind, ...] = (*BASE, WORD)) -> tuple[DataFrame, DataFrame]:
    """All documents as numbered rows, and every match in them: ``row``, ``kind``, ``start``, ``end`` (exclusive, in characters) and ``hash``.

    Only hashes of the values are stored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = settle(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col(repository).cast("string").alias("repository"),
                              F.col(owner).cast("string").alias("owner"),
                              F.concat(*[_matches(text, kind, i) for i, kind in enumerate(kinds)]).alias("matches")), "secret-candidates")
    before = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.col("length")).over(before)
    matches = (rows.select("row", "repository", "owner", F.inline("matches")).withColumn("end", end).where("counts")
               .select("row", "repository", "owner", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "hash"))
    return rows.drop("matches"), matches


def count_owners(matches: DataFrame) -> DataFrame:
    """For each ``hash`` the number of different ``repositories`` and ``owners`` that hold it; without an owner, a repository is its own.

    Repeats are dropped before each shuffle, so a value that stands
    everywhere costs no task more than its number of owners.
    """
    holders = matches.select("hash", F.coalesce("owner", F.concat(F.lit("repository "), "repository"), F.lit("")).alias("owner"), "repository")
    return (holders.distinct().groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
            .groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners")))


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", example_owners: int = 5) -> tuple[DataFrame, DataFrame]:
    """Documents as numbered rows (``row``, ``doc_id``), and the secrets in them.

    Secrets have ``row``, ``kind``, ``start`` and ``end`` (exclusive, in
    characters), ``hash`` of the value, ``repositories`` and ``owners`` that
    hold it, and ``live``: false for a value with ``example_owners`` owners or
    more, as copied examples have.  Passwords and tokens that are assigned to
    a name, access keys and long hexadecimal numbers are always returned;
    other long words of letters and digits only if they are live and lie in
    no other secret.  NULL texts are empty; repeated rows are searched each.
    """
    rows, matches = find_candidates(docs, repository, owner)
    matches = settle(matches, "secret-matches")
    judged = (matches.join(count_owners(matches), "hash")
              .withColumn("live", F.col("owners") < example_owners).drop("owner", "repository"))
    word = len(BASE)
    # A word overlaps an earlier or later secret of its row if it starts before the furthest end so far, or ends behind the next start.
    order = Window.partitionBy("row").orderBy("start", "kind", "end")
    known = F.col("kind") < word
    reach = F.max(F.when(known, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    following = F.min(F.when(known, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    alone = (F.coalesce(reach, F.lit(0)) <= F.col("start")) & (F.coalesce(following, F.col("end")) >= F.col("end"))
    secrets = judged.withColumn("alone", alone).where(known | (F.col("live") & F.col("alone"))).drop("alone")
    names = F.array(*[F.lit(kind.name) for kind in (*BASE, WORD)])
    return rows.select("row", "doc_id"), secrets.withColumn("rank", F.col("kind")).withColumn("kind", F.get(names, F.col("kind")))


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts of assigned, access-key and hexadecimal secrets, a digest of their places, and all places.

    Places are written ``kind:start:end``, sorted by start, then in the order
    of the kinds, and joined by commas.
    """
    rows, secrets = find_secrets(docs)
    places = F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind")))
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    by_row = secrets.groupBy("row").agg(places.alias("all"), *[F.count_if(F.col("kind") == kind.name).alias(f"n_{kind.name}") for kind in BASE])
    base = F.filter("all", lambda s: s["rank"] < len(BASE))
    return rows.join(by_row, "row", "left").select(
        "doc_id", *[F.coalesce(f"n_{kind.name}", F.lit(0)).alias(f"n_{kind.name}") for kind in BASE],
        F.sha2(F.coalesce(listed(base), F.lit("")).cast("binary"), 256).alias("base_sha256"), F.coalesce(listed(F.col("all")), F.lit("")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
