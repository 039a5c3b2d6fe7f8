"""Formats conversations as training text, with Spark expressions only.

A conversation becomes a line of blocks, one for each run of turns of the same role:

    <turn user>first text<next/>second text</turn><turn assistant>reply</turn>

"&", "<" and ">" in texts and roles are written as "&amp;", "&lt;" and "&gt;", so nothing in
a text can be taken for markup, and ``read_turns`` gives back the turns exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import let

NEXT, CLOSE = "<next/>", "</turn>"


def escape(text: Column) -> Column:
    """``text`` with no character left that starts or ends markup; null gives an empty text."""
    text = F.coalesce(text, F.lit(""))
    for plain, safe in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    """Undoes ``escape``."""
    for safe, plain in (("&gt;", ">"), ("&lt;", "<"), ("&amp;", "&")):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, learned_role: str = "assistant", id_column: str = "conv_id") -> DataFrame:
    """One row a conversation: ``id_column``, ``segments`` and ``formatted``.

    ``segments`` cuts the formatted text into pieces, each with ``loss``: true for the texts
    of ``learned_role``, false for all else. ``turns`` has ``turn``, ``role`` and ``text``;
    turns are put in order, ties by role and text, nulls first. Repeated rows are repeated
    turns. Rows without a conversation id form one conversation.
    """
    grouped = turns.groupBy(id_column).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def segments(turns: Column) -> Column:
        def role(at: Column) -> Column:
            return F.coalesce(F.get(turns, at)["role"], F.lit(""))

        def pieces(turn: Column, at: Column) -> Column:
            """Markup before a turn, its text, and the end of its block if no turn of its role follows."""
            opens = (at == 0) | (role(at - 1) != role(at))
            closes = (at == F.size(turns) - 1) | (role(at + 1) != role(at))
            return F.array(_piece(F.when(opens, F.concat(F.lit("<turn "), escape(role(at)), F.lit(">"))).otherwise(NEXT), F.lit(False)),
                           _piece(escape(turn["text"]), role(at) == learned_role),
                           _piece(F.when(closes, CLOSE).otherwise(""), F.lit(False)))

        return F.filter(F.flatten(F.transform(turns, pieces)), lambda s: s["text"] != "")

    return grouped.select(id_column, let(F.col("turns"), segments).alias("segments")).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def _piece(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation in order: an array of ``role`` and ``text``."""
    blocks = F.filter(F.split(formatted, CLOSE), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(F.substr(block, F.lit(len("<turn ") + 1)), ">", 1)
        texts = F.split(F.substr(block, F.length(role) + len("<turn ") + 2), NEXT)
        return F.transform(texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(segments: Column) -> Column:
    """All text that counts for the loss, as it was before formatting."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))
