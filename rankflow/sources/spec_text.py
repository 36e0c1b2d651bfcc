"""Generator spec lines: each holds one k, describing k chains of k vertices.

A line is usable when the whole line is an optional '+' followed by ASCII
digits (leading zeros allowed) with value 1 to 46340, so that k squared fits
in 32 bits as the generated ids always have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest k whose k * k still fits a signed 32-bit integer.
MAX_K = 46340

REASON_EMPTY = "empty line"
REASON_NOT_NUMBER = "not a number"
REASON_RANGE = "out of range"


def classify_spec_lines(specs: DataFrame) -> DataFrame:
    """Add ``k`` and ``reason`` (null for usable lines) to rows with a ``line``."""
    line = F.col("line")
    digits = F.regexp_replace(line, r"^\+", "")
    k = F.when(line.rlike(r"^\+?[0-9]+\z"), digits.try_cast("bigint"))
    reason = (F.when(line == "", F.lit(REASON_EMPTY))
              .when(~line.rlike(r"^\+?[0-9]+\z"), F.lit(REASON_NOT_NUMBER))
              .when(k.isNull() | (k < 1) | (k > MAX_K), F.lit(REASON_RANGE)))
    return specs.select("*", F.when(reason.isNull(), k).alias("k"), reason.alias("reason"))


def parse_spec_lines(specs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(spec_file, line_no, k)`` of usable lines and ``(spec_file, line_no, line, reason)`` rejects."""
    c = classify_spec_lines(specs)
    valid = c.where(F.col("reason").isNull()).select("spec_file", "line_no", "k")
    rejects = c.where(F.col("reason").isNotNull()).select("spec_file", "line_no", "line", "reason")
    return valid, rejects
