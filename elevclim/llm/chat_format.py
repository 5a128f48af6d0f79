"""Render conversations as training text that marks turns and the parts to learn.

A block holds adjacent turns of one role: ``<|im_start|>role<|im_sep|>text<|im_sep|>text<|im_end|>``.
Control strings inside roles and texts are broken up by a backslash, which reading removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

# What follows the first character of a control string, in this template and in other common ones.
_REST = r"\|(?:im_|endoftext|startoftext)|/?s>|/?INST\]|/?SYS>"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of each control string (and of each escaped one)."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*(?:{_REST}))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*(?:{_REST}))", "$1")


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, its formatted text in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A segment is ``text`` and ``learn``; the
    texts of ``learned_role`` are under the loss mask, all markup is outside. Null roles and texts
    count as empty, and rows without ``conv_id`` form one conversation. Equal turn numbers are ordered
    by role and text, null numbers come first, and repeated rows stay. An empty table gives no rows;
    other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    collected = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns")
    )
    # A block starts where the role differs from the turn before.
    starts = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (i == 1) | (F.element_at("turns", i)["role"] != F.element_at("turns", F.greatest(i - 1, F.lit(1)))["role"]),
    )

    def segment(content: Column, learn: Column) -> Column:
        return F.struct(content.alias("text"), learn.alias("learn"))

    def block(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), F.size("turns") + 1)
        role = F.element_at("turns", start)["role"]
        texts = F.transform(
            F.slice("turns", start, end - start),
            lambda t: F.array(
                segment(F.lit(BETWEEN), F.lit(False)), segment(escape(t["text"]), t["role"] == F.lit(learned_role))
            ),
        )
        opened = F.array(segment(F.concat(F.lit(START), escape(role)), F.lit(False)))
        return F.concat(opened, F.flatten(texts), F.array(segment(F.lit(END), F.lit(False))))

    return collected.withColumn("starts", starts).select(
        "conv_id", F.flatten(F.transform("starts", block)).alias("segments")
    )


def joined_text(segments: str = "segments") -> Column:
    """The formatted text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was before formatting."""
    learned = F.filter(segments, lambda s: s["learn"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""

    def turns(block: Column) -> Column:
        parts = F.split(F.regexp_replace(block, r"<\|im_end\|>$", ""), r"<\|im_sep\|>")
        return F.transform(
            F.slice(parts, 2, F.size(parts) - 1),
            lambda text: F.struct(unescape(F.element_at(parts, 1)).alias("role"), unescape(text).alias("text")),
        )

    blocks = F.split(formatted, r"<\|im_start\|>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks) - 1), turns))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and digest what reading the result gives back.

    ``turns_sha256`` covers role, line break, text and line break of each turn, ``loss_sha256`` the
    text under the loss mask.
    """
    formatted = format_conversations(turns).select("conv_id", joined_text().alias("whole"), learned_text().alias("learned"))
    read = formatted.withColumn("turns", read_turns(F.col("whole")))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("whole").cast("bigint").alias("formatted_chars"),
    )
