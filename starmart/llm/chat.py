"""Chat formatting that can be read back: every conversation survives a round trip.

A conversation is rendered as ``<s>[INST]role[/INST]text</s>`` for each turn.  The parser is
deterministic: a turn ends at the first ``</s>`` and its role at the first ``[/INST]``.  Each turn is
rendered as it is, parsed again and compared with its source.  Only a turn that comes back changed is
escaped: each control string in it gets a backslash after its first character, and control strings that
have backslashes there already get one more, so the parser can always take one away.  An escaped turn is
parsed and compared too.  Everything here is built from DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CONTROL = r"([<\[])(\\*)(/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"
_LONGEST = 2**31 - 1
_TURN_START, _ROLE_END, _TURN_END = "<s>[INST]", "[/INST]", "</s>"


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit(_TURN_START), turn["role"], F.lit(_ROLE_END), turn["text"], F.lit(_TURN_END))


def _escaped(turn: Column) -> Column:
    parts = [F.regexp_replace(turn[part], _CONTROL, r"$1\\$2$3").alias(part) for part in ("role", "text")]
    return F.struct(*parts)


def _safe_turn(turn: Column) -> Column:
    """The turn in the first form that the parser gives back as it was: as it is, or escaped."""

    def comes_back(form: Column) -> Column:
        return parse_conversation(_rendered(form)) == F.array(turn)

    lost = F.raise_error(F.lit("a chat turn can't be read back")).cast("struct<role:string,text:string>")
    return F.when(comes_back(turn), turn).when(comes_back(_escaped(turn)), _escaped(turn)).otherwise(lost)


def format_conversations(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """Render each conversation to one string, with the spans that a model should learn.

    Returns the conversation's id, ``formatted`` and ``loss_spans``: for every turn of
    ``learned_role`` the code points of its text as ``start`` (from 0) and ``length``.  Turns come
    in the order of ``turn_col``, ties by role and text; repeated rows are turns of their own.  Null
    roles and texts are empty.  Rows with a null id form one conversation.  Other columns are not
    read.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    safe = rows.withColumn("safe", _safe_turn(F.struct("role", "text")))
    body = safe.select(
        "conv",
        "turn",
        "role",
        "text",
        _rendered(F.col("safe")).alias("rendered"),
        F.char_length("safe.text").cast("long").alias("length"),
    )
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    end = F.sum(F.char_length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    start = end - F.col("length") - len(_TURN_END)
    placed = body.select(
        "conv",
        F.row_number().over(order).alias("place"),
        "rendered",
        F.when(F.col("role") == learned_role, F.struct(start.alias("start"), "length")).alias("span"),
    )
    grouped = placed.groupBy("conv").agg(
        F.array_sort(F.collect_list(F.struct("place", "rendered", "span"))).alias("turns")
    )
    spans = F.filter("turns.span", lambda span: span.isNotNull())
    return grouped.select(
        F.col("conv").alias(conv_col),
        F.array_join("turns.rendered", "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def parse_conversation(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of structs ``role`` and ``text``."""
    pieces = F.split(formatted, _TURN_END)
    turns = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def parts(turn: Column) -> Column:
        head = F.substring_index(turn, _ROLE_END, 1)
        role = F.substring(head, len(_TURN_START) + 1, _LONGEST)
        text = F.substring(turn, F.char_length(head) + len(_ROLE_END) + 1, F.lit(_LONGEST))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, parts)


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order, as it stood in the source."""
    parts = F.transform(
        spans,
        lambda s: unescape(
            F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))
        ),
    )
    return F.array_join(parts, "")
