"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.session import new_work_dir
from rankflow.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return read_table(spark, data_dir, "documents")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    The files cut the lineage and outlive any executor, so nothing before
    them runs again.
    """
    path = new_work_dir(df.sparkSession, f"llm-{label}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_in_groups(df: DataFrame, group: str, order: list[str], slices: int = 1024) -> DataFrame:
    """``df`` with ``position``: 0, 1, 2, ... within each value of ``group``.

    A group is cut into ``slices`` by a hash of the ``order`` columns. Each
    slice is numbered on its own and starts where the slices before it end,
    so a group that holds a large share of all rows is still spread over many
    tasks. The numbering depends on the rows alone, not on how Spark deals
    them out; rows equal in every ``order`` column take neighbouring numbers.
    ``df`` must have no columns ``slice``, ``slice_start`` or ``position``.
    """
    sliced = df.withColumn("slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    before = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(group, "slice").agg(F.count(F.lit(1)).alias("n"))
              .select(F.col(group).alias("g"), F.col("slice").alias("s"),
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("slice_start")))
    in_slice = Window.partitionBy(group, "slice").orderBy(*order)
    return (sliced.join(starts, sliced[group].eqNullSafe(starts.g) & (sliced["slice"] == starts.s))
            .withColumn("position", F.col("slice_start") + F.row_number().over(in_slice) - 1)
            .drop("g", "s", "slice", "slice_start"))


def look_up(rows: DataFrame, table: DataFrame, key: list[str], count: str, slices: int = 64) -> DataFrame:
    """``rows`` with the columns of ``table``, null where no row of it has their ``key``.

    ``table`` has each key once, with the ``count`` of rows that have it. Keys
    that hold more than one in ``slices`` of these are fewer than ``slices``
    and are broadcast, so that a frequent key does not fill one task. Null keys
    find nothing.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) > total / slices
    first = rows.join(F.broadcast(table.where(frequent)), key, "left")
    rest = first.where(F.col(count).isNull()).select(*rows.columns).join(table.where(~frequent), key, "left")
    return first.where(F.col(count).isNotNull()).unionByName(rest)
