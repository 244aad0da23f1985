"""Conversations as one training text each, with a mask of what to learn.

The grammar is ``<|im_start|>ROLE newline TEXT <|im_end|> newline`` for each
turn. Every turn is rendered as it is and parsed again. If that does not give
the source back, or leaves a control opening in the text, the turn is rendered
with its control openings escaped: ``<|`` gets a backslash inside, and one that
has some already gets one more. So every text survives, whatever it quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_in(role: Column) -> Column:
    """A role in one line; others than plain words are rare."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_out(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    turns = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda turn: F.struct(
        _role_out(F.substring_index(F.substr(turn, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(turn, F.locate("\n", turn) + 1)).alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted``, ``learned`` (start and length, in code points, of
    each assistant text in it) and ``exact`` (it parses to the source).

    Turns are ordered by ``turn``, then role and text, nulls first. Null roles and
    texts are empty. Repeated rows are turns of their own; rows with a null
    ``conv_id`` form one conversation."""
    source = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rendered = lambda text: F.concat(F.lit(OPEN), _role_in(F.col("role")), F.lit("\n"), text, F.lit(CLOSE))
    again = parse(rendered(F.col("text")))
    same = (F.size(again) == 1) & (again[0]["text"] == F.col("text")) & ~F.contains("text", F.lit("<|"))
    written = source.withColumn("shown", F.when(same, F.col("text")).otherwise(escape(F.col("text")))).withColumn(
        "segment", rendered(F.col("shown")))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = written.withColumn("number", F.row_number().over(in_order)).withColumn(
        "end", F.sum(F.length("segment")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    span = F.struct(
        (F.col("end") - len(CLOSE) - F.length("shown")).cast("int").alias("start"), F.length("shown").alias("length"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "number", "segment", "role", "text", F.when(F.col("role") == LEARNED_ROLE, span).alias("span")))).alias("turns"))
    return whole.select(
        "conv_id",
        F.array_join("turns.segment", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("learned"),
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"),
    ).withColumn("exact", parse(F.col("formatted")) == F.col("source")).drop("source")


def formatted_digest(conversations: DataFrame) -> DataFrame:
    """Digests of what the formatted texts hold, read back from them."""
    turns = parse(F.col("formatted"))
    learned = F.array_join(F.transform("learned", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"]))), "")
    return conversations.withColumns({"turns": turns, "loss": learned}).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "exact")
