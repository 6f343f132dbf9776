"""Write conversations as training text that parses back to exactly the same turns.

Grammar: an assistant turn is ``<s>role NEWLINE text</s>``, any other turn
``[INST]role NEWLINE text[/INST]``; turns follow each other without a gap. The parser
cuts at every opening string and reads each turn up to the first closing string.

Each turn is first written as it is and parsed again. If the turn that comes back
differs, because its text holds one of the four control strings or looks like an
escaped one, the text is escaped: every control string in it gets one more backslash
after its first character, which the parser takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ASSISTANT = "assistant"
_OPENING = r"(?=\[INST\]|<s>)"
_CLOSING = r"\[/INST\]|</s>"
_CONTROL_REST = r"(?=/?INST\]|/?s>)"


def escape(text: Column) -> Column:
    """``text`` without control strings: each gets one more backslash after its first character."""
    return F.regexp_replace(text, r"(?<=[\[<])(\\*)" + _CONTROL_REST, r"$1\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"(?<=[\[<])\\(\\*)" + _CONTROL_REST, "$1")


def _head(role: Column) -> Column:
    return F.concat(F.when(role == ASSISTANT, "<s>").otherwise("[INST]"), F.url_encode(role), F.lit("\n"))


def _tail(role: Column) -> Column:
    return F.when(role == ASSISTANT, "</s>").otherwise("[/INST]")


def parse_turns(formatted: Column) -> Column:
    """The turns of formatted text: an array of ``role, text`` structs."""
    turns = F.filter(F.split(formatted, _OPENING), lambda turn: turn != "")

    def read(turn: Column) -> Column:
        inside = F.get(F.split(F.regexp_replace(turn, r"^(?:\[INST\]|<s>)", ""), _CLOSING), F.lit(0))
        line = F.instr(inside, "\n")
        return F.struct(F.try_url_decode(F.substring(inside, F.lit(1), line - 1)).alias("role"),
                        unescape(F.substring(inside, line + 1, F.length(inside))).alias("text"))

    return F.transform(turns, read)


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """``<id_col>, formatted, turns, loss_spans, identical`` per conversation.

    ``turns`` are the turns parsed from ``formatted``, and ``identical`` says that they are
    the given ones. ``loss_spans`` are the code point ranges, end excluded, of the
    assistant's texts. Turns are ordered by number, then role, then text; repeated
    rows are repeated turns. A null text or role is an empty one. Rows without a
    conversation id form one conversation.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    given = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    plain = F.concat(_head(F.col("role")), F.col("text"), _tail(F.col("role")))
    source = F.array(F.struct("role", "text"))
    inner = F.when(parse_turns(plain) == source, F.col("text")).otherwise(escape(F.col("text")))
    written = given.withColumn("inner", inner).withColumn("head", F.length(_head(F.col("role")))) \
        .withColumn("whole", F.concat(_head(F.col("role")), F.col("inner"), _tail(F.col("role"))))

    before = Window.partitionBy("id").orderBy("turn", "role", "text")
    placed = written.withColumn("place", F.row_number().over(before)).withColumn(
        "start", F.coalesce(F.sum(F.length("whole")).over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    first = F.col("start") + F.col("head")
    span = F.when(F.col("role") == ASSISTANT, F.struct(first.alias("start"), (first + F.length("inner")).alias("end")))
    ordered = placed.groupBy("id").agg(F.sort_array(F.collect_list(
        F.struct("place", "whole", span.alias("span"), F.struct("role", "text").alias("source")))).alias("all"))
    formatted = ordered.select("id", "all", F.array_join(F.col("all.whole"), "").alias("formatted"))
    parsed = formatted.withColumn("turns", parse_turns(F.col("formatted")))
    return parsed.select(F.col("id").alias(id_col), "formatted", "turns",
                         F.filter(F.col("all.span"), lambda s: s.isNotNull()).alias("loss_spans"),
                         (F.col("turns") == F.col("all.source")).alias("identical"))


def chat_report(turns: DataFrame) -> DataFrame:
    """Counts and digests of what reads back from each formatted conversation."""
    formatted = format_conversations(turns)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
    return formatted.withColumn("learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "identical")
