"""Chat transcripts as training text that can be read back exactly.

Turns are written between marks:

    user       [INST]text[/INST]
    assistant  <s>text</s>
    system     <<SYS>>text<</SYS>>
    others     <turn hex-of-role>text</turn>

A text may itself contain such marks. After rendering, a turn is parsed again; where
that doesn't give back the turn, or its text holds any mark, whoever's, the text is
escaped: a backslash goes behind the first character of every mark in it, also of marks
that have backslashes there already, which makes the step reversible. So every unescaped
mark in the output is the template's own. All steps are built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NAMES = r"(?:/?INST\]|<?/?SYS>>|/?s>|turn [0-9A-F]*>|/turn>)"
_MARK = rf"([\[<])(\\*)({_NAMES})"
_ESCAPED = rf"([\[<])\\(\\*)({_NAMES})"
_TURN = (
    r"(?s)\[INST\].*?\[/INST\]|<<SYS>>.*?<</SYS>>|<s>.*?</s>|<turn [0-9A-F]*>.*?</turn>"
)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, r"$1$2$3")


def _render(role: Column, text: Column) -> Column:
    return (
        F.when(role == "user", F.concat(F.lit("[INST]"), text, F.lit("[/INST]")))
        .when(role == "assistant", F.concat(F.lit("<s>"), text, F.lit("</s>")))
        .when(role == "system", F.concat(F.lit("<<SYS>>"), text, F.lit("<</SYS>>")))
        .otherwise(F.concat(F.lit("<turn "), F.hex(F.encode(role, "UTF-8")), F.lit(">"), text, F.lit("</turn>")))
    )


def parse(formatted: Column) -> Column:
    """Turns of a formatted text: array of (role, text)."""
    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), _parse_turn)


def _parse_turn(turn: Column) -> Column:
    other = F.decode(F.unhex(F.regexp_extract(turn, r"^<turn ([0-9A-F]*)>", 1)), "UTF-8")
    role = (
        F.when(turn.startswith("[INST]"), F.lit("user"))
        .when(turn.startswith("<s>"), F.lit("assistant"))
        .when(turn.startswith("<<SYS>>"), F.lit("system"))
        .otherwise(other)
    )
    body = F.regexp_replace(
        turn, r"^(?:\[INST\]|<s>|<<SYS>>|<turn [0-9A-F]*>)|(?:\[/INST\]|</s>|<</SYS>>|</turn>)\z", ""
    )
    return F.struct(role.alias("role"), unescape(body).alias("text"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Returns ``conv_id``, ``formatted``, ``turns`` (role and text as read back
    from ``formatted``), ``n_escaped`` (turns whose text had to be escaped) and
    ``identical`` (what was read back equals the source).

    Turns are ordered by ``turn`` (nulls first), ties by role and text; repeated rows
    are repeated turns. Null roles and texts count as empty; rows with a null ``conv_id``
    form one conversation.
    """
    source = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    plain = _render(F.col("source.role"), F.col("source.text"))
    back = parse(plain)
    clean = ~F.col("source.text").rlike(_MARK) & (F.size(back) == 1) & (F.get(back, 0) == F.col("source"))
    rendered = turns.select("conv_id", "turn", source.alias("source")).select(
        "conv_id",
        "turn",
        "source",
        F.when(clean, plain).otherwise(_render(F.col("source.role"), escape(F.col("source.text")))).alias("out"),
        (~clean).cast("int").alias("escaped"),
    )
    chats = rendered.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "source", "out"))).alias("all"),
        F.sum("escaped").alias("n_escaped"),
    )
    written = chats.select("conv_id", F.array_join("all.out", "").alias("formatted"), "all.source", "n_escaped")
    return written.withColumn("turns", parse(F.col("formatted"))).select(
        "conv_id", "formatted", "turns", "n_escaped", (F.col("turns") == F.col("source")).alias("identical")
    )


def digests(chats: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of formatted conversations and of the text that a loss
    would cover (the assistant's), all taken from what was read back."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")
    return chats.withColumn("loss", loss).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(F.array_join(lines, ""), "UTF-8"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.encode("loss", "UTF-8"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "n_escaped",
        "identical",
    )
