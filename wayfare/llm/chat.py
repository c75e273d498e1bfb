"""Chat formatting of messages with typed content parts.

A message is a list of parts: text, image, audio or document. The formatter
visits the parts in order and writes text as it is and every other part as a
placeholder; it records where each attachment belongs and how many tokens it
will take once expanded. Messages become turns of one template::

    <|im_start|>role
    content<|im_end|>

Control strings all begin with ``<|``. A ``<|`` inside a text is written
``<\\|`` (one more backslash if there are some already), so no text can open
or close a turn, and reading takes the backslash out again.

Everything is built-in DataFrame functions. A conversation is one row of the
result, as long as its turns together. Null texts and roles are empty; turns
are ordered by turn number, then role and content; a null conversation id is a
conversation of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"

# type: kind of part; text: of text parts; uri: of attachments; width and
# height in pixels, seconds of audio, pages of a document.
PART_TYPE = ("struct<type:string,text:string,uri:string,width:int,height:int,"
             "seconds:double,pages:int>")


def escape(text: Column) -> Column:
    """Make control strings in ``text`` plain text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    # A role ends at the line's end, so it may hold no line break itself.
    return escape(F.replace(F.replace(role, F.lit("~"), F.lit("~0")), F.lit("\n"), F.lit("~1")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("~1"), F.lit("\n")), F.lit("~0"), F.lit("~"))


def _or_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def expanded_tokens(part: Column, patch_pixels: int = 28, audio_tokens_per_second: int = 25,
                    tokens_per_page: int = 256) -> Column:
    """Tokens an attachment takes in the model's input: one per image patch,
    a fixed number per second of audio or page; 0 for text."""
    patches = (F.ceil(_or_zero(part["width"]) / patch_pixels) * F.ceil(_or_zero(part["height"]) / patch_pixels))
    return (F.when(part["type"] == "image", patches)
            .when(part["type"] == "audio", F.ceil(_or_zero(part["seconds"]) * audio_tokens_per_second))
            .when(part["type"] == "document", _or_zero(part["pages"]) * tokens_per_page)
            .otherwise(F.lit(0))).cast("long")


def _visit(part: Column) -> Column:
    """What a part adds to the text; a part of unknown type counts as text."""
    kind = part["type"]
    return (F.when(kind.isin("image", "audio", "document"), F.concat(F.lit("<|"), kind, F.lit("|>")))
            .otherwise(escape(F.coalesce(part["text"], F.lit("")))))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, parts).

    Returns ``conv_id``, the ``formatted`` string, ``loss_spans`` (start and
    length, in characters, of each assistant content), ``attachments`` in
    order of appearance with their turn, and ``expanded_tokens``, their sum.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART_TYPE}>"))
    attachments = F.transform(
        F.filter(parts, lambda p: p["type"].isin("image", "audio", "document")),
        lambda p: F.struct(F.col("turn").alias("turn"), p["type"].alias("type"), p["uri"].alias("uri"),
                           expanded_tokens(p).alias("tokens")))
    turns = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(parts, _visit), "").alias("content"), attachments.alias("attachments"),
    ).withColumn("head", F.concat(F.lit(TURN_START), _escape_role(F.col("role")), F.lit("\n")))
    turns = turns.withColumn("piece", F.concat("head", "content", F.lit(TURN_END + "\n")))
    # Where each turn begins is a running sum, so long conversations cost no more per turn.
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    return (
        turns.withColumn("n", F.row_number().over(order))
        .withColumn("end", F.sum(F.char_length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("start", F.col("end") - F.char_length("piece") + F.char_length("head"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct(
            "n", "piece", "attachments",
            F.when(F.col("role") == "assistant",
                   F.struct(F.col("start"), F.char_length("content").cast("long").alias("length"))).alias("loss"),
        ))).alias("turns"))
        .select(
            "conv_id",
            F.array_join(F.col("turns.piece"), "").alias("formatted"),
            F.filter("turns.loss", lambda s: s.isNotNull()).alias("loss_spans"),
            F.flatten("turns.attachments").alias("attachments"),
        )
        .withColumn("expanded_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string: an array of (role, text), unescaped."""
    starts = F.split(formatted, r"<\|im_start\|>")
    pieces = F.slice(starts, F.lit(2), F.size(starts))
    return F.transform(pieces, lambda p: F.struct(
        _unescape_role(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.substring(p, F.locate("\n", p) + 1,
                             F.char_length(p) - F.locate("\n", p) - len(TURN_END) - 1)).alias("text")))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    return F.array_join(F.transform(
        loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def text_messages(conversations: DataFrame) -> DataFrame:
    """Plain rows (conv_id, turn, role, text) as messages of one text part."""
    part = F.struct(F.lit("text").alias("type"), F.col("text"), F.lit(None).alias("uri"), F.lit(None).alias("width"),
                    F.lit(None).alias("height"), F.lit(None).alias("seconds"), F.lit(None).alias("pages"))
    return conversations.select("conv_id", "turn", "role", F.array(part).cast(f"array<{PART_TYPE}>").alias("parts"))


def formatted_digest(conversations: DataFrame) -> DataFrame:
    """Format conversations and digest what the formatted strings hold: the
    turns read back, and the text a model would be trained on."""
    read = format_conversations(text_messages(conversations)).select(
        "conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")
