"""Preference data for training: a prompt with a chosen and a rejected completion.

The turns that both conversations start with are the prompt. It is rendered
once; from the first turn on that differs, each conversation is a completion of
its own. Spans mark what a model learns to write: the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is rendered: what comes before its role, its text and the next turn.
BEFORE_ROLE, BEFORE_TEXT, AFTER_TEXT = "<|turn|>", "\n", "<|end|>\n"


def _conversations(turns: DataFrame, id_col: str, name: str) -> DataFrame:
    """The turns of each conversation in their order."""
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"]))
    return turns.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(ordered.alias(name))


def _rendered(turns: Column) -> Column:
    return F.array_join(
        F.transform(
            turns, lambda t: F.concat(F.lit(BEFORE_ROLE), t["role"], F.lit(BEFORE_TEXT), t["text"], F.lit(AFTER_TEXT))
        ),
        "",
    )


def _learned(turns: Column, role: str) -> Column:
    """Start and end, in characters of the rendered turns, of the texts of a role and their end marks."""
    none = F.array().cast("array<struct<start: int, end: int>>")

    def add(done: Column, turn: Column) -> Column:
        start = done["at"] + len(BEFORE_ROLE + BEFORE_TEXT) + F.char_length(turn["role"])
        end = start + F.char_length(turn["text"]) + len(AFTER_TEXT)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == role, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id", learned_role: str = "assistant") -> DataFrame:
    """Pair the conversations of two tables by their id, with columns turn, role and text.

    Returns the id column, ``prompt_turns``, ``prompt``, ``chosen``, ``rejected``,
    and ``chosen_spans`` and ``rejected_spans``: the characters of each completion
    that count for the loss, as (start, end) with the end excluded. A null role is
    the user and a null text is empty. Turns are ordered by turn, nulls last, then
    by role and text; repeated turns all count. If one conversation is the start
    of the other, its completion is empty; if they are equal, both are.
    Conversations without an id or without a counterpart give no row. Other
    columns are not read.
    """
    pairs = _conversations(chosen, id_col, "chosen").join(_conversations(rejected, id_col, "rejected"), "id")
    # The shorter conversation is filled up with nulls, which equal no turn.
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, F.lit(False))
    pairs = pairs.withColumn("prompt_turns", F.when(differs == 0, F.size("chosen")).otherwise(differs - 1).cast("int"))

    def completion(side: str) -> Column:
        return F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side) - F.col("prompt_turns"), F.lit(0)))

    return pairs.select(
        F.col("id").alias(id_col),
        "prompt_turns",
        _rendered(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _rendered(completion("chosen")).alias("chosen"),
        _rendered(completion("rejected")).alias("rejected"),
        _learned(completion("chosen"), learned_role).alias("chosen_spans"),
        _learned(completion("rejected"), learned_role).alias("rejected_spans"),
    )
