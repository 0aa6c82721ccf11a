r"""Format conversations as training text, with the parts a model learns from marked.

A formatted conversation looks like this; adjacent turns of one role share a block::

    <turn>user
    first text
    <next>
    second text
    </turn>

Inside texts every ``<turn>``, ``</turn>`` and ``<next>`` gets a backslash in front, one more than it
already had, so a marker without one is always the template's and the texts can be read back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NEXT, CLOSE = "<turn>", "\n<next>\n", "\n</turn>\n"
LEARNED_ROLE = "assistant"
_MARKER = r"(?=</?turn>|<next>)"


def escape(text: Column) -> Column:
    """Put a backslash before every marker inside a text."""
    return F.regexp_replace(text, r"(?<!\\)(\\*+)" + _MARKER, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"(?<!\\)\\(\\*+)" + _MARKER, "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, segments)`` for every conv_id of ``turns`` (conv_id, turn, role, text).

    ``segments`` cuts the formatted text into pieces, each marked ``loss`` if the model learns from
    it: exactly the assistant's texts. Turns are taken by number, ties by role and then text. A null
    text or role is empty, a null turn number comes first, and repeated rows stay repeated. Line
    breaks and backslashes in a role are written as ``\\n`` and ``\\\\``. Other columns are ignored.
    """
    role = F.coalesce("role", F.lit(""))
    gathered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns")
    )

    def pieces(turn: Column, i: Column) -> Column:
        name = F.replace(F.replace(turn.role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
        goes_on = (i > 0) & (F.get("turns", i - 1).role == turn.role)
        before = F.when(goes_on, F.lit(NEXT)).otherwise(F.concat(F.when(i > 0, CLOSE).otherwise(""), F.lit(OPEN), name, F.lit("\n")))
        return F.array(
            F.struct(before.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn.text).alias("text"), (turn.role == LEARNED_ROLE).alias("loss")),
        )

    end = F.array(F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")))
    segments = F.concat(F.flatten(F.transform("turns", pieces)), end)
    return gathered.select("conv_id", segments.alias("segments")).select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def parse_conversations(formatted: Column) -> Column:
    """The turns, as an array of ``(role, text)``, read back from a formatted conversation."""

    def turns(block: Column) -> Column:
        name = F.substring_index(block, "\n", 1)
        role = F.replace(F.replace(F.replace(F.substr(name, F.lit(len(OPEN) + 1)), F.lit("\\\\"), F.lit("\\ ")), F.lit("\\n"), F.lit("\n")), F.lit("\\ "), F.lit("\\"))
        texts = F.split(F.substr(block, F.length(name) + 2), NEXT, -1)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, CLOSE, -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Check figures of the formatted conversations, all read back from the formatted text: number of
    turns, a digest of roles and texts, length and digest of the learned text, and total length."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text)), "")
    read = format_conversations(turns).select("conv_id", "formatted", parse_conversations(F.col("formatted")).alias("turns"), learned.alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
