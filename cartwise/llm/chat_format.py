"""Conversations as single training texts, with attachments and a loss mask.

A message is a list of typed parts. Text parts are kept, with control strings escaped so that a
text cannot forge a turn; neighbouring text parts are one text, so that they cannot do so together either; image, audio and document parts become placeholders, and the
attachments are recorded in the same order with the number of tokens the model will put in their
place. Only assistant texts count for the loss.

The messages of a conversation are ordered by turn, a missing turn first; ties go by role and
text, and repeated rows are kept. A missing role or text is empty. An unknown kind of part is
treated as a document. A conversation is one row of the result and has to fit one record.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind string, text string, uri string, width long, height long, seconds double, pages long>"


@dataclass(frozen=True)
class Template:
    """The strings that mark turns, and all strings that a text must not contain unescaped."""

    turn: str = "<|turn|>"
    body: str = "<|body|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
        "<|im_start|>", "<|im_end|>", "<|endoftext|>",
    )
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    # Tokens that stand for an attachment: image patches, audio frames, document pages.
    patch_side: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024

    def control_strings(self) -> tuple[str, ...]:
        return (self.turn, self.body, self.end, self.image, self.audio, self.document, *self.reserved)


def escape(text: Column, template: Template) -> Column:
    """Double each backslash and put one after the first character of each control string."""
    inside = "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in template.control_strings())
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), inside, r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_message(text: Column) -> Column:
    """A plain text as a message of one part."""
    empty = {"uri": "string", "width": "long", "height": "long", "seconds": "double", "pages": "long"}
    fields = [F.lit("text").alias("kind"), text.alias("text")]
    return F.array(F.struct(*fields, *(F.lit(None).cast(kind).alias(name) for name, kind in empty.items())))


def _tokens(part: Column, template: Template) -> Column:
    side = F.lit(template.patch_side)
    count = (
        F.when(part["kind"] == "image", F.ceil(part["width"] / side) * F.ceil(part["height"] / side))
        .when(part["kind"] == "audio", F.ceil(part["seconds"] * template.tokens_per_second))
        .otherwise(part["pages"] * template.tokens_per_page)
    )
    return F.coalesce(count.cast("long"), F.lit(0))


def _joined_texts(parts: Column) -> Column:
    """The parts, with each run of text parts as one."""
    is_text = lambda part: part["kind"].eqNullSafe("text")

    def visit(done: Column, part: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        text = F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit("")))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(last.withField("text", text)))
        return F.when((F.size(done) > 0) & is_text(last) & is_text(part), joined).otherwise(F.concat(done, F.array(part)))

    return F.aggregate(parts, F.array().cast(f"array<{PART}>"), visit)


def _segment(text: Column, in_loss: Column) -> Column:
    return F.struct(text.alias("text"), in_loss.alias("in_loss"))


def _visit(part: Column, from_assistant: Column, template: Template) -> Column:
    """What a part puts into the formatted text."""
    placeholder = (
        F.when(part["kind"] == "image", template.image)
        .when(part["kind"] == "audio", template.audio)
        .otherwise(template.document)
    )
    is_text = part["kind"].eqNullSafe("text")
    text = escape(F.coalesce(part["text"], F.lit("")), template)
    return _segment(F.when(is_text, text).otherwise(placeholder), is_text & from_assistant)


def format_conversations(messages: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation, from rows of `conv_id, turn, role, parts`.

    `segments` is the formatted text in pieces, each in or out of the loss mask; see
    `formatted_text` and `loss_text`. `attachments` lists `kind, uri, tokens` in order.
    """
    role = F.coalesce("role", F.lit(""))
    parts = _joined_texts(F.coalesce("parts", F.array().cast(f"array<{PART}>")))
    outside = F.lit(False)
    # Messages are written out before the shuffle, each on its own.
    message = F.struct(
        "turn",
        role.alias("role"),
        F.concat(
            F.array(_segment(F.concat(F.lit(template.turn), escape(role, template), F.lit(template.body)), outside)),
            F.transform(parts, lambda part: _visit(part, role == "assistant", template)),
            F.array(_segment(F.lit(template.end), outside)),
        ).alias("segments"),
        F.transform(
            F.filter(parts, lambda part: ~part["kind"].eqNullSafe("text")),
            lambda part: F.struct(part["kind"], part["uri"], _tokens(part, template).alias("tokens")),
        ).alias("attachments"),
    )
    return (
        messages.select("conv_id", message.alias("message"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("message")).alias("messages"))
        .select(
            "conv_id",
            F.size("messages").cast("long").alias("n_turns"),
            F.flatten("messages.segments").alias("segments"),
            F.flatten("messages.attachments").alias("attachments"),
        )
    )


def formatted_text() -> Column:
    return F.array_join("segments.text", "")


def loss_text() -> Column:
    """All text under the loss mask, as it was before formatting."""
    trained = F.filter("segments", lambda segment: segment["in_loss"])
    return unescape(F.array_join(F.transform(trained, lambda segment: segment["text"]), ""))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted text, as an array of `role, text`."""
    turns = F.split(formatted, re.escape(template.end))
    fields = F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda turn: F.split(F.substr(turn, F.lit(len(template.turn) + 1)), re.escape(template.body)),
    )
    return F.transform(fields, lambda f: F.struct(unescape(f[0]).alias("role"), unescape(f[1]).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format rows of `conv_id, turn, role, text` and report what the result says when read back.

    `turns_sha256` covers role and text of each turn, each followed by a line feed; `loss_sha256`
    the text that the loss counts.
    """
    messages = conversations.select("conv_id", "turn", "role", text_message(F.col("text")).alias("parts"))
    read = format_conversations(messages).select(
        "conv_id", formatted_text().alias("formatted"), loss_text().alias("loss")
    ).withColumn("turns", read_turns(F.col("formatted")))
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
