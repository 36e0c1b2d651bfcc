"""Chat transcripts from logged conversations, without the logs that others continue.

Chat services often log a conversation again after every turn, so that most
logs are the beginning of a longer one. A rolling hash over its turns gives
every conversation a key for each of its beginnings. A conversation whose key
is a proper beginning of another is dropped, and of equal ones the first id
stays. Only the texts of what is left are shuffled and rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.llm.common import written
from rankflow.sources.tables import read_table

START, END = "<|im_start|>", "<|im_end|>"


def beginnings(turns: DataFrame) -> DataFrame:
    """For each turn of each conversation the key of all turns up to it: ``conv_id, turns, key, whole``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = (turns.where(F.col("conv_id").isNotNull())
              .select("conv_id", "turn", F.xxhash64(role, text).alias("h1"), F.xxhash64(text, role).alias("h2"))
              .distinct())
    in_order = Window.partitionBy("conv_id").orderBy("turn", "h1", "h2")
    numbered = hashed.withColumn("turns", F.row_number().over(in_order))
    so_far = Window.partitionBy("conv_id").orderBy("turns").rowsBetween(Window.unboundedPreceding, 0)

    def rolled(h: str) -> Column:
        return F.bit_xor(F.xxhash64("turns", h)).over(so_far)

    return numbered.select("conv_id", "turns", F.struct("turns", rolled("h1").alias("a"), rolled("h2").alias("b"))
                           .alias("key"),
                           F.lead("turns").over(Window.partitionBy("conv_id").orderBy("turns")).isNull().alias("whole"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ``conv_id`` of every conversation that no other continues or repeats under a smaller id."""
    keys = written(beginnings(turns), "beginnings")
    first = keys.where("whole").groupBy("key").agg(F.min("conv_id").alias("conv_id"))
    return first.join(keys.where("not whole").select("key").distinct(), "key", "left_anti").select("conv_id")


def render(turns: DataFrame) -> DataFrame:
    """One transcript per conversation: ``conv_id, n_turns, text``, each turn between start and end marks.

    Marks that occur inside a turn are broken up, so a message cannot forge a turn.
    """
    def plain(c: Column) -> Column:
        return F.regexp_replace(F.coalesce(c.cast("string"), F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")

    said = F.array_sort(F.collect_set(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                               F.coalesce("text", F.lit("")).alias("text"))))
    lines = F.transform("said", lambda t: F.concat(F.lit(START), plain(t["role"]), F.lit("\n"), plain(t["text"]),
                                                   F.lit(END)))
    return (turns.groupBy("conv_id").agg(said.alias("said"))
            .select("conv_id", F.size("said").alias("n_turns"), F.array_join(lines, "\n").alias("text")))


def transcripts(turns: DataFrame) -> DataFrame:
    """Transcripts of the maximal conversations of ``conv_id, turn, role, text`` rows.

    Repeated rows count once. Turns are ordered by number, nulls first, then by
    content. A null role or text counts as empty. Rows without a conversation
    id belong to none and are left out.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    return render(turns.join(maximal_conversations(turns), "conv_id", "left_semi"))


def conversation_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcripts of all logged conversations that no longer log contains."""
    return transcripts(read_table(spark, data_dir, "conversations"))
