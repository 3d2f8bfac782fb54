"""Dialogues rendered from the view of each participant in turn.

For every participant, the dialogue is written once with that speaker as the assistant and all others as named
users; system turns stay system turns.  Only the participant's own text carries the training mask.

A view comes in parts of ``TURNS_PER_PART`` turn numbers, so that a dialogue of any length never has to fit in one
task: a view is the concatenation of its parts in order.  Everything is built-in column expressions.

Turns run by turn number (null last), then speaker and text.  A turn row that is repeated exactly counts once, unless it has
no number: then nothing shows that it is the same turn.  Marks of the format that a text itself contains get a blank inside,
so that no text can pose as a turn.  Null texts count as empty, null speakers speak as ``unknown``, rows without a dialogue id form one dialogue.  A
dialogue with system turns only has no participants and gives no view.  Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_PART = 256
SYSTEM = "system"


def _header(row: dict[str, Column]) -> Column:
    """The opening line of a turn; names lose line breaks and angle brackets, which would close it early."""
    name = F.regexp_replace(row["speaker"], r"[\n\r<>|]", "_")
    role = F.when(row["speaker"] == SYSTEM, "system").when(row["own"], "assistant").otherwise(F.concat(F.lit("user name="), name))
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))


CLOSE = "<|im_end|>\n"
FORGED = r"<\|(?=im_(?:start|end)\|>)"


def rotate_perspectives(turns: DataFrame, speaker: str = "role") -> DataFrame:
    """One row per dialogue, participant and part.

    ``mask`` lists the (start, end) code points of ``text`` to train on: the participant's own words and the mark
    that ends them.
    """
    said = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")).alias("speaker"),
        F.regexp_replace(F.coalesce("text", F.lit("")), FORGED, "< |").alias("text"),
    )
    times = F.when(F.col("turn").isNull(), F.col("n")).otherwise(1).cast("int")
    counted = said.groupBy(*said.columns).agg(F.count(F.lit(1)).alias("n"))
    said = counted.select(*said.columns, F.explode(F.array_repeat(F.lit(1), times))).drop("col")
    part = F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(2**62)).cast("bigint")
    views = turns.select("conv_id", F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")).alias("perspective"))
    views = views.where(F.col("perspective") != SYSTEM).distinct().withColumnRenamed("conv_id", "_conv")
    parts = (
        said.groupBy("conv_id", part.alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col("turn").isNull(), "turn", "speaker", "text"))).alias("turns"))
    )
    seen = parts.join(views, parts["conv_id"].eqNullSafe(views["_conv"]))

    def add(a: Column, t: Column) -> Column:
        row = {"speaker": t["speaker"], "own": t["speaker"] == F.col("perspective")}
        begin = a["at"] + F.length(_header(row))
        end = begin + F.length(t["text"]) + len(CLOSE) - 1
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct(
            (end + 1).alias("at"), F.when(row["own"], F.array_append(a["mask"], span)).otherwise(a["mask"]).alias("mask")
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))
    rendered = F.transform(
        "turns",
        lambda t: F.concat(
            _header({"speaker": t["speaker"], "own": t["speaker"] == F.col("perspective")}), t["text"], F.lit(CLOSE)
        ),
    )
    return seen.select(
        "conv_id",
        "perspective",
        "part",
        F.array_join(rendered, "").alias("text"),
        F.aggregate("turns", start, add, lambda a: a["mask"]).alias("mask"),
        F.size("turns").alias("n_turns"),
    )
