"""Format conversations for training, with built-in expressions only.

A conversation's turns are collected as structs and sorted, neighbours with
the same role are merged into one block, and the blocks are concatenated:

    <|turn|>user<|text|>first text<|next|>second text<|end|>

Control strings of this and of common other templates are broken up inside
texts by a backslash, and backslashes are doubled, so nothing that a user
writes can act as markup and every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
# The first character of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL = r"(<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _blocks(turns: Column) -> Column:
    """Runs of turns with the same role, as structs of role and texts."""
    last = F.size(turns) - 1
    starts = F.filter(F.sequence(F.lit(0), last), lambda i: (i == 0) | (turns[i]["role"] != turns[F.greatest(i - 1, F.lit(0))]["role"]))

    def block(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get(starts, k + 1), last + 1)
        return F.struct(turns[start]["role"].alias("role"),
                        F.transform(F.slice(turns, start + 1, end - start), lambda t: t["text"]).alias("texts"))

    return F.transform(starts, block)


def _parts(block: Column) -> Column:
    """A block's markup and texts in order; ``loss`` marks the text that a model is trained on."""
    def part(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    texts = F.transform(block["texts"], lambda t, i: F.array(
        part(F.when(i == 0, F.lit("")).otherwise(F.lit(NEXT)), F.lit(False)),
        part(escape(t), block["role"] == F.lit(TRAINED_ROLE))))
    return F.concat(F.array(part(F.concat(F.lit(TURN), escape(block["role"]), F.lit(TEXT)), F.lit(False))),
                    F.flatten(texts), F.array(part(F.lit(END + "\n"), F.lit(False))))


def _loss_spans(parts: Column) -> Column:
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(acc: Column, p: Column) -> Column:
        size = F.length(p["text"])
        span = F.array(F.struct(acc["at"].alias("start"), size.alias("length")))
        return F.struct((acc["at"] + size).alias("at"),
                        F.when(p["loss"], F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(parts, zero, step, lambda acc: acc["spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    Turns are in the order of ``turn``, null first; repeated rows stay, and
    rows with the same turn are ordered by role and text.  A null role or text
    is empty; extra columns are left out.  ``loss_spans`` has start and length
    in code points of each assistant text in ``formatted``.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    parts = sorted_turns.select("conv_id", _blocks(F.col("turns")).alias("blocks")).select(
        "conv_id", F.flatten(F.transform("blocks", _parts)).alias("parts"))
    return parts.select("conv_id", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("formatted"),
                        _loss_spans(F.col("parts")).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as structs of role and text."""
    def block(raw: Column) -> Column:
        halves = F.split(raw, r"\Q" + TEXT + r"\E", 2)
        role = unescape(F.substring(halves[0], len(TURN) + 1, 1 << 30))
        return F.transform(F.split(halves[1], r"\Q" + NEXT + r"\E", -1),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    raw = F.split(formatted, r"\Q" + END + r"\E\n", -1)
    return F.flatten(F.transform(F.slice(raw, 1, F.size(raw) - 1), block))


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text that a model is trained on, unescaped and without anything between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turns and trained text of each conversation as read back from the formatted text."""
    done = format_conversations(turns).select(
        "*", read_turns(F.col("formatted")).alias("turns"),
        read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
