"""Preference pairs for training: one prompt, a chosen and a rejected completion.

The turns that two conversations have in common at their start are the
prompt, rendered once. What follows in each is a completion, with the spans
of its text that the loss counts: the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.expressions import let

#: How a turn is written. The end mark belongs to what the assistant learns to write.
TURN_START, TURN_HEAD_END, TURN_END = "<|", "|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"


def _unmarked(text: Column) -> Column:
    """A text in which no turn can start or end: ``<|`` is written with a backslash between."""
    return F.replace(text, F.lit("<|"), F.lit("<\\|"))


def _head(turn: Column) -> Column:
    role = F.replace(_unmarked(turn["role"]), F.lit("|>"), F.lit("|\\>"))
    return F.concat(F.lit(TURN_START), role, F.lit(TURN_HEAD_END))


def _body(turn: Column) -> Column:
    return F.concat(_unmarked(turn["text"]), F.lit(TURN_END))


def render(turns: Column) -> Column:
    """Turns as one text."""
    return F.array_join(F.transform(turns, lambda turn: F.concat(_head(turn), _body(turn))), "")


def learned_spans(turns: Column) -> Column:
    """Start and end, in characters of the rendered turns, of what the assistant says."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_head(turn))
        end = begin + F.length(_body(turn))
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(turn["role"] == LEARNED_ROLE, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add)["spans"]


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render pairs of conversations given as turns.

    ``turns`` has one row per turn: pair_id, chosen (boolean: which of the two
    conversations), turn, role and text. Returns one row per pair: pair_id,
    prompt, prompt_turns, chosen, chosen_spans, rejected and rejected_spans.
    Null roles and texts count as empty, and turns with equal numbers are
    ordered by role and text. Where one conversation is missing, or both are
    equal, a completion is empty. Each pair is one training example, so its
    turns are gathered in one row. A turn without a pair_id is a pair of its
    own, with the other side empty. A turn whose ``chosen`` is null belongs to
    neither side. Turn marks inside roles and texts are escaped.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    alone = F.when(F.col("pair_id").isNull(), F.monotonically_increasing_id())
    pairs = turns.select("pair_id", "chosen", "turn", "role", "text", alone.alias("alone")).groupBy("pair_id", "alone").agg(
        F.sort_array(F.collect_list(F.when(F.col("chosen"), turn))).alias("a"), F.sort_array(F.collect_list(F.when(~F.col("chosen"), turn))).alias("b")
    )
    same = F.zip_with("a", "b", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first_other = let(F.array_position(same, F.lit(False)).cast("int"), lambda at: F.when(at > 0, at - 1).otherwise(F.size("a")))
    cut = pairs.withColumn("prompt_turns", first_other)

    def after(side: str) -> Column:
        return F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side) - F.col("prompt_turns"), F.lit(0)))

    return cut.select(
        "pair_id",
        render(F.slice("a", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        "prompt_turns",
        render(after("a")).alias("chosen"),
        learned_spans(after("a")).alias("chosen_spans"),
        render(after("b")).alias("rejected"),
        learned_spans(after("b")).alias("rejected_spans"),
    )
