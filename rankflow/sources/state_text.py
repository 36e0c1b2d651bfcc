"""Rank state text files: one ``id<TAB>n1#n2#...;rank`` line per vertex.

Line rules: exactly one tab; before it an id of ASCII digits, not 0; after it
exactly one ';' separating a '#'-separated neighbour list from the rank.
Empty list tokens are dropped (so a trailing '#' is harmless and the list may
be empty); the rest must be ASCII digit strings. The rank is a finite,
unsigned decimal with optional fraction and exponent ('0', '0.25',
'4.3E-6'). Numbers must fit 64 bits.

A retried task can leave a second copy of a line. Valid lines of one id that
parse identically yield one row; an id whose valid lines disagree is dropped
and all its lines are quarantined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions import ascii_digits, digits_to_long, double_text, finite_decimal
from rankflow.session import free_path, path_exists

LIST_DDL = "id BIGINT, neighbors ARRAY<BIGINT>"
STATE_DDL = LIST_DDL + ", rank DOUBLE"

REASON_BLANK = "blank line"
REASON_TAB = "not exactly one tab"
REASON_ID = "bad id"
REASON_SINK_ID = "id is the sink"
REASON_SEMICOLON = "not exactly one ';'"
REASON_NEIGHBOUR = "bad neighbour"
REASON_RANK = "missing or bad rank"
REASON_CONFLICT = "conflicts with another line of the same id"


def classify_state_lines(lines: DataFrame) -> DataFrame:
    """Add ``id, neighbors, rank, reason`` to rows with a ``line``; valid lines have no reason."""
    line = F.col("line")
    halves = F.split(line, "\t", -1)
    id_text = F.try_element_at(halves, F.lit(1))
    body = F.try_element_at(halves, F.lit(2))
    parts = F.split(F.coalesce(body, F.lit("")), ";", -1)
    list_text = F.try_element_at(parts, F.lit(1))
    rank_text = F.try_element_at(parts, F.lit(2))
    tokens = F.array_remove(F.split(F.coalesce(list_text, F.lit("")), "#", -1), "")
    neighbors = F.transform(tokens, digits_to_long)
    vid = digits_to_long(id_text)
    rank = finite_decimal(F.coalesce(rank_text, F.lit("")))
    reason = (F.when(line == "", F.lit(REASON_BLANK))
              .when(F.size(halves) != 2, F.lit(REASON_TAB))
              .when(vid.isNull(), F.lit(REASON_ID))
              .when(vid == 0, F.lit(REASON_SINK_ID))
              .when(F.size(parts) != 2, F.lit(REASON_SEMICOLON))
              .when(F.exists(neighbors, lambda x: x.isNull()), F.lit(REASON_NEIGHBOUR))
              .when(rank.isNull(), F.lit(REASON_RANK)))
    return lines.select("*", vid.alias("id"), neighbors.alias("neighbors"), rank.alias("rank"),
                        reason.alias("reason"))


def resolve_state_lines(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split classified lines into state rows ``id, neighbors, rank`` and rejects.

    One aggregation per id compares the smallest and largest parsed value;
    it is combined map-side, so many copies of one line collapse early.
    """
    valid = classified.where(F.col("reason").isNull())
    parsed = F.struct("neighbors", "rank")
    per_id = valid.groupBy("id").agg(F.min(parsed).alias("lo"), F.max(parsed).alias("hi"))
    state = (per_id.where(F.col("lo") == F.col("hi"))
             .select("id", F.col("lo.neighbors").alias("neighbors"), F.col("lo.rank").alias("rank")))
    conflicting = per_id.where(F.col("lo") != F.col("hi")).select("id")
    conflicts = (valid.join(conflicting, "id", "left_semi")
                 .select("file_name", "line_no", "line", F.lit(REASON_CONFLICT).alias("reason")))
    malformed = classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return state, malformed.unionByName(conflicts)


def parse_state_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """State rows and rejects of ``file_name, line_no, line`` rows."""
    return resolve_state_lines(classify_state_lines(lines))


def state_line_text(state: DataFrame) -> DataFrame:
    """``value`` column holding ``id<TAB>n1#n2;rank`` for each state row."""
    joined = F.coalesce(F.array_join(F.col("neighbors").cast("array<string>"), "#"), F.lit(""))
    return state.select(F.concat(F.col("id").cast("string"), F.lit("\t"), joined, F.lit(";"),
                                 double_text(F.col("rank"))).alias("value"))


def write_state_text(state: DataFrame, path: str) -> None:
    """Write ``id, neighbors, rank`` rows as state lines; rows with a null rank are skipped."""
    state_line_text(state.where(F.col("rank").isNotNull())).write.mode("error").text(path)


def write_round_text(lists: DataFrame, ranks: DataFrame, path: str) -> None:
    """Write one round's state (``lists`` joined with ``ranks`` on id) as text lines.

    A round whose text is already complete (a restart after the text was
    written) is left as it is; the rows would be the same. What a stopped
    attempt left half-written stays, and the text goes to a new folder beside it.
    """
    spark = ranks.sparkSession
    if path_exists(spark, f"{path}/_SUCCESS"):
        return
    # Both tables have the same buckets; the narrow ranks are hashed and the long lists stream past them unsorted.
    narrow = ranks.select("id", "rank").hint("shuffle_hash")
    # Every round repeats all lists, so the lines are compressed; readers of text folders unpack them.
    state_line_text(lists.join(narrow, "id")).write.mode("error").text(free_path(spark, path), compression="gzip")


def round_text_writer(lists: DataFrame, state_dir: str) -> Callable[[int, DataFrame], None]:
    """A per-round hook that writes ``state_dir/round-NN`` from ``lists`` and the round's ranks."""
    return lambda i, ranks: write_round_text(lists, ranks, f"{state_dir}/round-{i:02d}")


def read_state_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a folder of state lines: ``(state rows, rejects)``."""
    lines = (spark.read.text(path)
             .select(F.input_file_name().alias("file_name"),
                     F.lit(None).cast("bigint").alias("line_no"),
                     F.col("value").alias("line")))
    return parse_state_lines(lines)
