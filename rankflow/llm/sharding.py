"""Shards along a Hilbert curve through several metadata dimensions.

Every dimension is cut into cells of about equal row counts. The cells of all
dimensions form a grid; the Hilbert curve visits the grid so that neighbours
on the curve are neighbours in every dimension. Rows sorted along the curve
and cut into equal runs therefore give shards with narrow ranges in all
dimensions at once, and a reader that filters on any of them can skip most
files by their smallest and largest values (``shard_ranges``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType, TimestampType

from rankflow.llm.common import documents, number_in_groups, written

# Bytes a stored document takes beside its text: its id.
ID_BYTES = 8


def _number(df: DataFrame, name: str) -> Column | None:
    """The column as a number that keeps its order, NaN as null; none for text and other types."""
    kind, x = df.schema[name].dataType, F.col(f"`{name}`")
    if isinstance(kind, DateType):
        x = F.unix_date(x)
    elif isinstance(kind, (TimestampType, TimestampNTZType)):
        x = F.unix_micros(x.cast("timestamp"))
    elif not isinstance(kind, (NumericType, BooleanType)):
        return None
    x = x.cast("double")
    return F.when(~F.isnan(x), x)


def _text_cuts(value: Column, df: DataFrame, cells: int) -> list[str]:
    """Values that part the rows of ``df`` into ``cells`` runs of about equal counts, in the order of whole texts."""
    known = df.select(value.alias("value")).where("value is not null")
    counts = known.groupBy("value").agg(F.count("value").alias("n"))
    ordered = written(counts.orderBy("value").withColumn("part", F.spark_partition_id()), "values")
    # One row per sorted part, so one task can add them up.
    parts = Window.orderBy("part")
    starts = (ordered.groupBy("part").agg(F.sum("n").alias("rows"))
              .select("part", (F.sum("rows").over(parts) - F.col("rows")).alias("start"),
                      F.sum("rows").over(Window.partitionBy()).alias("total")))
    up_to = F.col("start") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    found = (ordered.join(F.broadcast(starts), "part").withColumn("up_to", up_to)
             .agg(*[F.min(F.when(F.col("up_to") * cells >= F.col("total") * i, F.col("value"))).alias(f"c{i}")
                    for i in range(1, cells)]).first())
    return sorted({cut for cut in found if cut is not None}, key=lambda cut: cut.encode())


def _grid(df: DataFrame, dims: list[str], bits: int) -> list[Column]:
    """For each dimension, the cell 0 .. 2^bits - 1 of a row; nulls and NaN share cell 0."""
    cells = 1 << bits
    steps = F.array(*[F.lit(i / cells) for i in range(1, cells)])
    numbers = {d: x for d in dims if (x := _number(df, d)) is not None}
    cuts = df.agg(*[F.percentile_approx(x, steps, 1000) for x in numbers.values()]).first() if numbers else []
    cuts = {d: sorted(set(found or [])) for d, found in zip(numbers, cuts, strict=True)}
    values = numbers | {d: F.col(f"`{d}`").cast("string") for d in dims if d not in numbers}
    for d in set(dims) - set(numbers):
        cuts[d] = _text_cuts(values[d], df, cells)
    return [sum((F.coalesce(values[d] > F.lit(cut), F.lit(False)).cast("int") for cut in cuts[d]), F.lit(0))
            for d in dims]


def hilbert_index(axes: Column, dims: int, bits: int) -> Column:
    """Place on the Hilbert curve of the grid point ``axes``, an array of ``dims`` longs below 2^bits."""
    levels = [1 << b for b in range(bits - 1, -1, -1)]
    turns = F.array(*[F.struct(F.lit(q).alias("q"), F.lit(i).alias("i")) for q in levels[:-1] for i in range(dims)])

    def turn(x: Column, at: Column) -> Column:
        # Undo the rotation or reflection of the sub-cube that this level enters.
        low = (at["q"] - 1).cast("bigint")
        mine = F.get(x, at["i"])
        swap = F.get(x, F.lit(0)).bitwiseXOR(mine).bitwiseAND(low)
        flipped = F.transform(x, lambda v, j: F.when(j == 0, v.bitwiseXOR(low)).otherwise(v))
        swapped = F.transform(x, lambda v, j: F.when((j == 0) != (j == at["i"]), v.bitwiseXOR(swap)).otherwise(v))
        return F.when(mine.bitwiseAND(at["q"].cast("bigint")) != 0, flipped).otherwise(swapped)

    x = F.aggregate(turns, axes, turn) if bits > 1 else axes
    gray = F.aggregate(x, F.array().cast("array<bigint>"), lambda out, v: F.concat(
        out, F.array(F.coalesce(F.try_element_at(out, F.lit(-1)), F.lit(0)).bitwiseXOR(v))))

    def to_place(g: Column) -> Column:
        last = F.get(g, F.lit(dims - 1))
        fix = F.aggregate(F.array(*[F.lit(q).cast("bigint") for q in levels]), F.lit(0).cast("bigint"),
                          lambda t, q: F.when(last.bitwiseAND(q) > 1, t.bitwiseXOR(q - 1)).otherwise(t))
        places = F.array(*[F.struct(F.lit(b).alias("b"), F.lit(i).alias("i"))
                           for b in range(bits - 1, -1, -1) for i in range(dims)])
        # The bits of all axes, interleaved from the highest level down.
        start = F.struct(F.lit(0).cast("bigint").alias("k"), fix.alias("t"))
        return F.aggregate(places, start, lambda acc, p: F.struct(
            (acc["k"] * 2 + F.getbit(F.get(g, p["i"]).bitwiseXOR(acc["t"]), p["b"])).alias("k"),
            acc["t"].alias("t")))["k"]

    return F.get(F.transform(F.array(gray), to_place), F.lit(0))


def hilbert_shards(df: DataFrame, dims: list[str], order: list[str], shards: int, bits: int = 4) -> DataFrame:
    """``df`` with ``curve_index``, ``shard`` (0 .. shards - 1) and ``slot`` (place in the shard).

    ``order`` names the columns that fix the order of rows in one grid cell.
    Shard sizes differ by one row at most. Nulls count as the smallest value
    of their dimension; repeated rows each keep a slot; an empty table gives
    an empty result. Columns of ``df`` named like an added one are replaced.
    """
    if shards < 1 or bits < 1 or not dims or bits * len(dims) > 12:
        raise ValueError("need shards >= 1, a dimension, and at most 12 bits over all dimensions")
    cells = _grid(df, dims, bits)
    code = F.lit(0)
    for c in cells:
        code = code * (1 << bits) + c
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in ("curve_index", "shard", "slot")])
    keyed = df.select(code.alias("cell"), *[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(order)],
                      row.alias("row"))
    # At most 4096 cells (12 bits), so one task can order them and every task can hold them.
    axes = F.array(*[F.shiftright(F.col("cell"), bits * (len(dims) - 1 - i)).bitwiseAND((1 << bits) - 1)
                     .cast("bigint") for i in range(len(dims))])
    sizes = (keyed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("curve_index", hilbert_index(axes, len(dims), bits)))
    along = Window.orderBy("curve_index").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.broadcast(sizes.select(
        F.col("cell").alias("c"), "curve_index", F.coalesce(F.sum("n").over(along), F.lit(0)).alias("cell_start"),
        F.sum("n").over(Window.orderBy("curve_index").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)).alias("total")))
    numbered = number_in_groups(keyed, "cell", [f"k{i}" for i in range(len(order))])
    placed = (numbered.join(starts, F.col("cell") == F.col("c"))
              .withColumn("place", F.col("cell_start") + F.col("position"))
              .withColumn("shard", F.expr(f"place * {shards} div total").cast("int")))
    return placed.select("row.*", "curve_index", "shard",
                         F.expr(f"place - (shard * total + {shards - 1}) div {shards}").alias("slot"))


def shard_ranges(sharded: DataFrame, dims: list[str]) -> DataFrame:
    """Per shard its row count and each dimension's smallest and largest value, for skipping files."""
    return sharded.groupBy("shard").agg(
        F.count(F.lit(1)).alias("rows"),
        *[f(d).alias(f"{name}_{d}") for d in dims for name, f in (("min", F.min), ("max", F.max))])


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, rows in slot order."""
    shards = F.col("shard")
    (sharded.repartition(shards).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """All documents in shards of equal row counts, near in language, source and length.

    One row per document: its size in bytes, a checksum of its text, and its
    shard and slot. A null text has no bytes.
    """
    docs = documents(spark, data_dir)
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select("doc_id", "lang", "source", "n_chars",
                         (F.octet_length(text) + ID_BYTES).cast("bigint").alias("size"),
                         F.crc32(text).alias("text_crc32"))
    placed = hilbert_shards(narrow, ["lang", "source", "n_chars"], ["doc_id"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve_index")
