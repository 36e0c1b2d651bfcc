"""Jobs over saved rank state: typed (``rank_state``) or as text (``state_lines``).

These are the restartable units of a ranking run: one round from saved
state, resuming a stopped run, summing and exporting saved ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators import state as st
from rankflow.operators.ranking import LOSSY, STANDARD, UNDAMPED, Variant
from rankflow.session import free_path, new_work_dir
from rankflow.sources.rank_text import read_rank_text, read_total_text, total_frame, write_rank_text, write_total_text
from rankflow.sources.state_text import (
    parse_state_lines,
    read_state_text,
    write_state_text,
)
from rankflow.sources.tables import read_table

# The id bound of the ranking program's final output cut.
DEFAULT_MAX_ID = 100


def saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed saved state ``id, neighbors, rank``."""
    return read_table(spark, data_dir, "rank_state")


def state_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved state text lines ``file_name, line_no, line``."""
    return read_table(spark, data_dir, "state_lines").select("file_name", "line_no", "line")


def parsed_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """State rows read from the saved text lines; the quarantine goes to ``out_dir/rejects``."""
    out_dir = out_dir or new_work_dir(spark, "state-parse")
    state, rejects = parse_state_lines(state_lines(spark, data_dir))
    rejects.write.mode("error").parquet(free_path(spark, f"{out_dir}/rejects"))
    return state


def state_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined saved state lines with the reason."""
    return parse_state_lines(state_lines(spark, data_dir))[1]


def scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributions of one round from the typed state."""
    return st.scatter(saved_state(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """List length of every saved vertex."""
    return st.out_degrees(saved_state(spark, data_dir))


def inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each id receives in one round from the typed state."""
    return st.inflow(saved_state(spark, data_dir))


def inflow_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved structure merged with one round's inflow."""
    return st.inflow_merge(saved_state(spark, data_dir))


def dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dangling mass of one round and its even (and truncated) share."""
    return st.dangling_mass(saved_state(spark, data_dir))


def standard_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One standard round from the typed state."""
    return st.step(saved_state(spark, data_dir), STANDARD)


def lossy_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lossy round from the typed state."""
    return st.step(saved_state(spark, data_dir), LOSSY)


def undamped_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One undamped round from the typed state."""
    return st.step(saved_state(spark, data_dir), UNDAMPED)


def rank_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, rank`` of every saved vertex, null ranks kept."""
    return st.distinct_state(saved_state(spark, data_dir)).select("id", "rank")


def rank_id_filter(spark: SparkSession, data_dir: str, max_id: int = DEFAULT_MAX_ID) -> DataFrame:
    """Saved ranks of the vertices with ``id <= max_id``: a cut by id, not a top-k."""
    ranks = saved_state(spark, data_dir).select("id", "rank").distinct()
    return ranks.where(F.col("id") <= max_id)


def run_rounds_with_state(
    state: DataFrame,
    rounds: int,
    variant: Variant,
    work_dir: str,
) -> DataFrame:
    """Apply ``rounds`` rounds, writing every finished round as state text under ``work_dir/state``.

    Rank tables and a progress record per round live in ``work_dir/run``; a
    rerun with the same ``work_dir`` continues after the last finished round.
    The input is only read.
    """
    return st.run_state_rounds(state, rounds, variant, work_dir=f"{work_dir}/run", text_dir=f"{work_dir}/state")[0]


def standard_resume(spark: SparkSession, data_dir: str, rounds: int = 10,
                    work_dir: str | None = None) -> DataFrame:
    """Continue a standard run from the typed saved state for ``rounds`` more rounds.

    With ``rounds == 0`` the result is the deduplicated saved rows, null ranks as 0.
    """
    state = saved_state(spark, data_dir)
    if rounds == 0:
        return st.distinct_state(state).select("id", "neighbors",
                                               F.coalesce("rank", F.lit(0.0)).alias("rank"))
    work_dir = work_dir or new_work_dir(spark, "standard-resume")
    return run_rounds_with_state(state, rounds, STANDARD, work_dir)


def resume_lossy(spark: SparkSession, data_dir: str, completed: int = 7, total_rounds: int = 10,
                 work_dir: str | None = None) -> DataFrame:
    """Continue a lossy run whose saved text state ends after round ``completed``.

    Runs the ``total_rounds - completed`` missing rounds; with none missing
    the parsed state is returned.
    """
    if not 0 <= completed <= total_rounds:
        raise ValueError("need 0 <= completed <= total_rounds")
    state = parse_state_lines(state_lines(spark, data_dir))[0]
    if completed == total_rounds:
        return state
    work_dir = work_dir or new_work_dir(spark, "resume-lossy")
    return run_rounds_with_state(state, total_rounds - completed, LOSSY, work_dir)


def lossy_state_round(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One-round job: parse the saved text state (rejects quarantined), one lossy
    round, next state written as text lines under ``out_dir/state/round-01``."""
    out_dir = out_dir or new_work_dir(spark, "lossy-round")
    state, rejects = parse_state_lines(state_lines(spark, data_dir))
    rejects.write.mode("error").parquet(free_path(spark, f"{out_dir}/rejects"))
    return run_rounds_with_state(state, 1, LOSSY, out_dir)


def state_total_line(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total job: sum the ranks of the parsed text state and write ``final PR<TAB>total``."""
    out_dir = out_dir or new_work_dir(spark, "state-total")
    state, rejects = parse_state_lines(state_lines(spark, data_dir))
    rejects.write.mode("error").parquet(free_path(spark, f"{out_dir}/rejects"))
    path = free_path(spark, f"{out_dir}/total")
    write_total_text(total_frame(state), path)
    return read_total_text(spark, path)


def rank_total_line(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sum the ranks of the typed state (copies once, nulls as 0) and write the total line."""
    out_dir = out_dir or new_work_dir(spark, "rank-total")
    path = free_path(spark, f"{out_dir}/total")
    write_total_text(total_frame(st.distinct_state(saved_state(spark, data_dir))), path)
    return read_total_text(spark, path)


def rank_lines_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the saved ranks as ``(id,rank)`` lines and read them back."""
    out_dir = out_dir or new_work_dir(spark, "rank-lines")
    ranks = saved_state(spark, data_dir).select("id", "rank").distinct()
    path = free_path(spark, f"{out_dir}/ranks")
    write_rank_text(ranks, path)
    return read_rank_text(spark, path)


def state_lines_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed state as text lines and read the folder back by the text rules."""
    out_dir = out_dir or new_work_dir(spark, "state-lines")
    path = free_path(spark, f"{out_dir}/state")
    write_state_text(st.distinct_state(saved_state(spark, data_dir)), path)
    state, _ = read_state_text(spark, path)
    return state
