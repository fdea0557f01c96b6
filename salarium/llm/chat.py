"""Chat conversations as training texts with a loss mask.  All in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: What follows the first character of a control string, of this and other common templates.
_CONTROL = r"(?=\||/?s>|/?INST\]|<SYS>>|</SYS>>)"

#: Stands for the attachments while the texts around them are escaped; where a text has it, a letter follows.
_MARK = "\uE000"
_ATTACHED = {"image": "i", "audio": "a", "document": "d"}

#: Parts of a message; only the fields of the part's type are used.
PARTS = ("array<struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>")


def escape(text: Column) -> Column:
    """Put a backslash inside every control string, after those that stand there already."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1")


def _tokens(part: Column, patch: int, per_second: float, per_page: int) -> Column:
    """How many tokens a placeholder stands for once it is expanded."""
    return (F.when(part["type"] == "image", F.ceil(part["width"] / patch) * F.ceil(part["height"] / patch))
            .when(part["type"] == "audio", F.ceil(part["seconds"] * per_second))
            .otherwise(part["pages"] * per_page).cast("long"))


def flatten_parts(turns: DataFrame, patch: int = 28, per_second: float = 25.0, per_page: int = 1024) -> DataFrame:
    """Replace ``parts`` by ``body`` and ``attachments``.

    Parts are visited in order.  Texts are escaped as they stand together, so
    no control string arises where two meet; an image, audio or document
    part becomes a placeholder such as ``<|image|>`` and an attachment with
    its ``type``, ``ref`` and number of ``tokens`` (NULL if its size is
    unknown).  The n-th placeholder belongs to the n-th attachment.  NULL
    parts and texts are empty; a part of another type counts as text.
    """
    attached = lambda part: F.coalesce(part["type"].isin(*_ATTACHED), F.lit(False))
    parts = F.coalesce("parts", F.array().cast(PARTS))
    mark = lambda part: F.concat(F.lit(_MARK), F.substring(part["type"], 1, 1))
    joined = F.array_join(F.transform(parts, lambda part: F.when(attached(part), mark(part)).otherwise(
        F.coalesce(F.replace(part["text"], F.lit(_MARK), F.lit(_MARK + "t")), F.lit("")))), "")
    body = escape(joined)
    for kind, letter in _ATTACHED.items():
        body = F.replace(body, F.lit(_MARK + letter), F.lit(f"<|{kind}|>"))
    body = F.replace(body, F.lit(_MARK + "t"), F.lit(_MARK))
    attachments = F.transform(F.filter(parts, attached), lambda part: F.struct(
        part["type"].alias("type"), part["ref"].alias("ref"), _tokens(part, patch, per_second, per_page).alias("tokens")))
    return turns.withColumns({"body": body, "attachments": attachments}).drop("parts")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    ``formatted`` is the whole conversation; ``loss_spans`` are the places
    (``start`` from 0 and ``length``, in characters) of the bodies whose role
    is ``learn_from``; ``attachments`` are those of all turns.  Turns are
    sorted by number; equal numbers by role and body, and repeated rows stay.
    A NULL role is empty, and rows with a NULL ``conv_id`` form one conversation.
    """
    turns = flatten_parts(turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), "parts"))
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR))
    turns = turns.withColumn("segment", F.concat(head, "body", F.lit(END)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    before = F.coalesce(F.sum(F.char_length("segment")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = turns.select("conv_id", F.row_number().over(order).alias("n"), "segment", "attachments",
                            F.when(F.col("role") == learn_from, F.struct(
                                (before + F.char_length(head)).alias("start"),
                                F.char_length("body").cast("long").alias("length"))).alias("span"))
    rows = F.sort_array(F.collect_list(F.struct("n", "segment", "span", "attachments")))
    return (numbered.groupBy("conv_id").agg(rows.alias("rows"))
            .select("conv_id", F.array_join("rows.segment", "").alias("formatted"),
                    F.array_compact("rows.span").alias("loss_spans"), F.flatten("rows.attachments").alias("attachments")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and unescaped ``text``."""

    def turn(segment: Column) -> Column:
        return F.struct(unescape(F.substring_index(F.substring(segment, len(START) + 1, 1 << 30), SEPARATOR, 1)).alias("role"),
                        unescape(F.substring_index(segment, SEPARATOR, -1)).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|im_end\|>"), lambda segment: segment != ""), turn)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format text messages (``conv_id``, ``turn``, ``role``, ``text``) and digest what the output holds.

    Per conversation: ``n_turns`` and ``turns_sha256`` of the turns read back
    (role and text, each with a line end), ``loss_chars`` and ``loss_sha256``
    of the unescaped text under the loss mask, and ``formatted_chars``.
    """
    part = F.struct(F.lit("text").alias("type"), F.col("text"), *[F.lit(None).alias(n) for n in ("ref", "width", "height", "seconds", "pages")])
    chats = format_conversations(messages.withColumn("parts", F.array(part).cast(PARTS)))
    learned = F.transform("loss_spans", lambda s: unescape(F.col("formatted").substr(s["start"].cast("int") + 1, s["length"].cast("int"))))
    lines = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = chats.select("conv_id", lines.alias("lines"), F.array_join(learned, "").alias("learned"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"))
    return read.select("conv_id", F.size("lines").cast("long").alias("n_turns"),
                       F.sha2(F.array_join("lines", "").cast("binary"), 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"),
                       F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
