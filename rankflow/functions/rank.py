"""The rank update of one round as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def next_rank(inflow: Column, reached: Column, n: int, damping: float, teleport_all: bool,
              share: float) -> Column:
    """``(1 - d) / N + d * S(v)`` (0 for an unreached vertex unless ``teleport_all``) plus ``d * share``.

    ``inflow`` is S(v), null when nothing reached the vertex; ``share`` is the
    dangling share of the round, already truncated where the variant asks.
    """
    base = F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce(inflow, F.lit(0.0))
    if not teleport_all:
        base = F.when(reached, base).otherwise(F.lit(0.0))
    return base + F.lit(damping * share)
