"""Chat text for preference training.

A chosen and a rejected conversation begin alike. Their longest common run of
first turns is rendered once, as the prompt; what follows on either side is the
completion, of which only the assistant's own words are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "struct<turn: bigint, role: string, text: string>"


def rendered(turns: Column) -> Column:
    """Turns as text: the role in marks, the words, an end mark."""
    return F.array_join(F.transform(turns, lambda t: F.concat(header(t), t["text"], F.lit("<|end|>\n"))), "")


def header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def segments(turns: Column) -> Column:
    """Turns as (text, trained) parts whose texts together are the rendered turns."""

    def parts(t: Column) -> Column:
        body = F.concat(t["text"], F.lit("<|end|>\n"))
        return F.array(
            F.struct(header(t).alias("text"), F.lit(False).alias("trained")),
            F.struct(body.alias("text"), (t["role"] == "assistant").alias("trained")),
        )

    return F.flatten(F.transform(turns, parts))


def after(turns: Column, n: Column) -> Column:
    return F.slice(turns, n + 1, F.greatest(F.size(turns) - n, F.lit(0)))


def clean_turns(turns: Column) -> Column:
    """Turns in order; a null list is empty, a null role or text is an empty string."""

    def plain(t: Column) -> Column:
        return F.struct(t["turn"].alias("turn"), *(F.coalesce(t[c], F.lit("")).alias(c) for c in ("role", "text")))

    return F.array_sort(F.transform(F.coalesce(turns, F.array().cast(f"array<{TURN}>")), plain))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Prompt and masked completions of each pair of conversations.

    ``pairs`` has pair_id and the arrays chosen and rejected of (turn, role,
    text). Returns pair_id, n_common (turns in the prompt), prompt, chosen and
    rejected (parts of (text, trained); trained parts are the assistant's). Two
    equal conversations have empty completions; pairs that share no turn have
    an empty prompt. Turns with the same number are taken in the order of role
    and text. Extra columns are ignored and repeated rows stay.
    """
    ordered = pairs.select("pair_id", clean_turns(F.col("chosen")).alias("c"), clean_turns(F.col("rejected")).alias("r"))
    same = F.zip_with("c", "r", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    differs = F.array_position(same, F.lit(False))
    counted = ordered.withColumn("n", F.when(differs == 0, F.size("c")).otherwise(differs - 1).cast("int"))
    return counted.select(
        "pair_id",
        F.col("n").cast("long").alias("n_common"),
        rendered(F.slice("c", F.lit(1), F.col("n"))).alias("prompt"),
        segments(after(F.col("c"), F.col("n"))).alias("chosen"),
        segments(after(F.col("r"), F.col("n"))).alias("rejected"),
    )
