"""Training examples from conversations, one for the view of each speaker.

A model can learn to answer as any party of a dialogue.  For every speaker the
dialogue is written out with that speaker as the assistant, all others as named
users, and marks on what the model has to learn: the speaker's own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.llm.storage import saved
from growthkit.operators.ranking import number_in_order
from growthkit.sources.tables import read_table

#: Turns that one example holds at most, besides the narrator's first, which each repeats; longer dialogues continue in further examples.
TURNS = 256
START, END = "<|im_start|>", "<|im_end|>"
NARRATOR = "system"


def _plain(text: Column) -> Column:
    """Text in which no mark can be mistaken for the end or start of a turn."""
    return F.replace(text, F.lit("<|im_"), F.lit("< |im_"))


def _rendered(turn: Column) -> Column:
    """A turn as the model reads it in the view of ``speaker``: its heading and its content with the end mark."""
    who = (
        F.when(turn["role"] == F.col("speaker"), F.lit("assistant"))
        .when(turn["role"] == NARRATOR, F.lit(NARRATOR))
        .otherwise(F.concat(F.lit("user name="), F.translate(_plain(turn["role"]), "\n", " ")))
    )
    return F.struct(
        (turn["role"] == F.col("speaker")).alias("own"),
        F.concat(F.lit(START), who, F.lit("\n")).alias("heading"),
        F.concat(_plain(turn["text"]), F.lit(END)).alias("content"),
    )


def speaker_views(turns: DataFrame, turns_in_part: int = TURNS) -> DataFrame:
    """One row for every speaker and part of each conversation in ``turns`` (conv_id, turn, role, text).

    ``text`` is the rendered part and ``learn`` lists the stretches (start and
    end, in characters) that the speaker said, each with its end mark.  The role
    ``system`` narrates: it keeps its role in every view and has no view of its
    own.  Each part holds the next ``turns_in_part`` turns of the dialogue, after
    the narrator's first turn if that stands in an earlier part.  Every speaker gets every part,
    also those in which they are silent, so their parts make up the whole dialogue.

    In roles and texts ``<|im_`` becomes ``< |im_``, so they can't end a turn.
    A null role is the speaker "unknown", a null text is empty, and turns
    without number come first.  Rows that repeat all four columns count once;
    other rows with the same turn follow each other by role and text.  Rows
    without conv_id belong to no conversation and are left out.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    placed = number_in_order(rows.distinct(), ["conv_id"], "turn", ["role", "text"], "place", turns_in_part).select(
        "conv_id", F.floor((F.col("place") - 1) / turns_in_part).cast("int").alias("part"), "place", "role", "text"
    )
    placed = saved(placed, "turns")
    last = placed.groupBy("conv_id").agg(F.max("part").alias("last")).where("last > 0")
    opening = placed.where(F.col("role") == NARRATOR).groupBy("conv_id").agg(F.min(F.struct("place", "part", "text")).alias("first"))
    again = opening.join(last, "conv_id").where("first.part < last").select(
        "conv_id",
        F.explode(F.sequence(F.col("first.part") + 1, F.col("last"))).alias("part"),
        "first.place",
        F.lit(NARRATOR).alias("role"),
        "first.text",
    )
    parts = (
        placed.union(again)
        .groupBy("conv_id", "part")
        .agg(F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    )
    speakers = placed.where(F.col("role") != NARRATOR).select("conv_id", F.col("role").alias("speaker")).distinct()
    views = parts.join(speakers, "conv_id")
    said = views.withColumn("said", F.transform("turns", _rendered))
    lengths = F.transform("said", lambda t: F.length(t["heading"]) + F.length(t["content"]))
    ends = F.aggregate(
        lengths,
        F.array(F.lit(0)),
        lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)),
    )
    own = F.transform(
        "said",
        lambda t, i: F.struct(
            (F.get("ends", i) + F.length(t["heading"])).alias("start"),
            F.get("ends", i + 1).alias("end"),
            t["own"].alias("own"),
        ),
    )
    learn = F.transform(F.filter(own, lambda s: s["own"]), lambda s: F.struct(s["start"], s["end"]))
    return said.withColumn("ends", ends).select(
        "conv_id",
        "part",
        "speaker",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("said", lambda t: F.concat(t["heading"], t["content"])), "").alias("text"),
        learn.alias("learn"),
    )


def conversation_views_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation as seen by each of its speakers."""
    return speaker_views(read_table(spark, base_dir, "conversations"))
