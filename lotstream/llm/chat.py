r"""Conversations as training text, with the part that a model is trained on marked.

The turns of a conversation are collected, sorted and joined by Spark expressions alone. Turns in a
row by the same role share one block, so a model never sees the same role speak twice:

    <|turn|>user<|text|>Hello<|next|>Are you there?<|end|><|turn|>assistant<|text|>Yes<|end|>

Texts may contain the marks of this template or of others. Every such control string gets one
backslash after its first character (``<|end|>`` becomes ``<\|end|>``, and ``<\|end|>`` becomes
``<\\|end|>``), so no text can close its own turn and removing one backslash restores each text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"

#: What follows the first character of a control string: this template's marks, and the sequence
#: and instruction marks of other common chat templates.
CONTROL = r"\||/?s>|/?INST\]|/?SYS>>"


def escape(text: Column) -> Column:
    """``text`` with one more backslash in each control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{CONTROL}))", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{CONTROL}))", r"$1$2")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One training text per conversation.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns
    ``conv_id``, ``formatted`` (the whole text) and ``segments``: the same text cut into pieces, each
    with ``in_loss``, true for the texts of ``trained_role`` and false for marks and other roles.

    Turns are ordered by ``turn``, then role and text, so ties have one order; repeated rows stay as
    turns of their own. A null text or role is empty, a null ``turn`` comes first, and turns with a
    null ``conv_id`` form one conversation. An empty table gives no rows.
    """
    collected = turns.groupBy("conv_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.coalesce(F.col("turn"), F.lit(-(2**63))).alias("turn"),
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )

    def pieces(turn: Column, i: Column) -> Column:
        goes_on = (i > 0) & (F.get(F.col("turns"), i - 1)["role"] == turn["role"])
        stays = F.coalesce(F.get(F.col("turns"), i + 1)["role"] == turn["role"], F.lit(False))
        opening = F.when(goes_on, NEXT).otherwise(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT)))
        piece = lambda text, in_loss: F.struct(text.alias("text"), in_loss.alias("in_loss"))
        return F.array(
            piece(opening, F.lit(False)),
            piece(escape(turn["text"]), turn["role"] == trained_role),
            piece(F.when(stays, "").otherwise(END), F.lit(False)),
        )

    return collected.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments")).select(
        "conv_id", F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments"
    )


def parse_conversation(formatted: Column) -> Column:
    """The turns of a formatted text, in order, as an array of ``role`` and ``text``."""
    literal = lambda mark: mark.replace("|", r"\|")
    blocks = F.filter(F.split(formatted, literal(TURN)), lambda _, i: i > 0)

    def turns(block: Column) -> Column:
        head_and_body = F.split(block, literal(TEXT))
        texts = F.split(F.regexp_replace(head_and_body[1], literal(END) + "$", ""), literal(NEXT))
        return F.transform(
            texts, lambda text: F.struct(unescape(head_and_body[0]).alias("role"), unescape(text).alias("text"))
        )

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads each text back, to compare with what went in.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (SHA-256 of role, line feed, text and line feed
    of every turn), ``loss_chars`` and ``loss_sha256`` (length and SHA-256 of all unescaped text that
    the loss covers) and ``formatted_chars``.
    """
    read_back = format_conversations(turns).select(
        "conv_id",
        parse_conversation(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"])), ""
        ).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
