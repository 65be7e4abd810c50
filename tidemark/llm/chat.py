"""Chat formatting with typed content parts, in DataFrame operations only.

A turn says a list of parts: text, images, audio clips and documents. Each part
is visited in order. Text is escaped; any other part leaves a placeholder and
an entry in the list of attachments with the tokens that it will take up. All
turns of a conversation become one text:

    <|turn|>ROLE<|says|>CONTENT<|end|>

A backslash in a role or text is doubled and ``<|`` is written ``<\\|``, so no text can
look like a marker, and every text can be read back exactly. A ``|`` that begins a
later part gets a backslash too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Tokens per tile of an image, second of audio and page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_part(text: Column) -> Column:
    """A plain text as the one part of a turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("units")))


def _visit(part: Column, place: Column) -> Column:
    marker = F.concat(F.lit("<|"), escape(part["kind"]), F.lit(":"), place.cast("string"), F.lit("|>"))
    text = escape(F.coalesce(part["text"], F.lit("")))
    # the part before may end with <
    safe = F.when((place > 0) & text.startswith("|"), F.concat(F.lit("\\"), text)).otherwise(text)
    return F.when(part["kind"].isNull() | (part["kind"] == "text"), safe).otherwise(marker)


def _tokens(part: Column) -> Column:
    per_unit = F.lit(0)
    for kind, n in TOKENS_PER_UNIT.items():
        per_unit = F.when(part["kind"] == kind, F.lit(n)).otherwise(per_unit)
    return (F.coalesce(part["units"], F.lit(1)) * per_unit).cast("long")


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         content_col: str = "text", learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: the id column, ``formatted``, ``loss_mask`` and ``attachments``.

    ``content_col`` holds text, or an array of parts (``kind``, ``text``,
    ``ref``, ``units``), where units are an image's tiles, seconds of audio or pages.
    ``loss_mask`` lists start and length, in code points of ``formatted``, of
    what ``learn_role`` says. ``attachments`` lists turn number from 0,
    ``kind``, ``ref`` and expanded ``tokens`` in order of the placeholders.

    Turns are ordered by turn number; equal numbers, and repeated rows, which
    all stay, by role and content. Null roles and texts count as empty, a null
    number comes first, and rows with a null id form one conversation.
    """
    plain = isinstance(turns.schema[content_col].dataType, T.StringType)
    content = F.col(content_col)
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"),
                        (text_part(content) if plain else F.coalesce(content, F.expr("array()"))).alias("parts"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    rows = rows.withColumns({
        "head": head, "body": F.array_join(F.transform("parts", _visit), ""),
        "files": F.transform(F.filter("parts", lambda p: p["kind"] != "text"),
                             lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens")))})
    order = Window.partitionBy("conv").orderBy("turn", "role", "body")
    size = F.length("head") + F.length("body") + F.lit(len(END))
    rows = rows.withColumns({"n": F.row_number().over(order) - 1,
                             "before": F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size})
    said = F.struct("n", F.concat("head", "body", F.lit(END)).alias("piece"), (F.col("role") == learn_role).alias("learn"),
                    (F.col("before") + F.length("head")).cast("long").alias("start"),
                    F.length("body").cast("long").alias("length"), "files")
    talks = rows.groupBy("conv").agg(F.array_sort(F.collect_list(said)).alias("said"))
    return talks.select(
        F.col("conv").alias(conv_col), F.array_join("said.piece", "").alias("formatted"),
        F.transform(F.filter("said", lambda s: s["learn"]),
                    lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))).alias("loss_mask"),
        F.flatten(F.transform("said", lambda s: F.transform(
            s["files"], lambda f: F.struct(s["n"].alias("turn"), f["kind"].alias("kind"), f["ref"].alias("ref"),
                                           f["tokens"].alias("tokens"))))).alias("attachments"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (role and text of each) and ``loss_text``, both taken from the formatted text."""
    def turn(piece: Column) -> Column:
        halves = F.split(piece, r"<\|says\|>", 2)
        body = F.left(halves[1], F.length(halves[1]) - len(END))
        return F.struct(unescape(halves[0]).alias("role"), unescape(body).alias("text"))

    pieces = F.slice(F.split("formatted", r"<\|turn\|>", -1), 2, 1 << 30)
    learnt = F.transform("loss_mask", lambda m: unescape(F.substring(F.col("formatted"), m["start"].cast("int") + 1, m["length"].cast("int"))))
    return formatted.withColumns({"turns": F.transform(pieces, turn), "loss_text": F.array_join(learnt, "")})
