"""Working folders and table helpers tied to a SparkSession.

Iterative jobs cut their lineage by writing each round as a table in the
shared folder the cluster names in ``spark.checkpoint.dir``. That folder must
be reachable from every executor (HDFS, S3, a shared mount); a round written
there survives the loss of any executor and doubles as resumable state.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Ends the names of records that are still being written.
UNFINISHED = ".unfinished"


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder of this session (``spark.checkpoint.dir``)."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "rankflow needs a shared working folder: set spark.checkpoint.dir "
            "(or call sparkContext.setCheckpointDir) to a path every executor can reach"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared working folder."""
    return f"{shared_dir(spark)}/rankflow/{label}-{uuid.uuid4().hex[:12]}"


def default_partitions(spark: SparkSession) -> int:
    """Partition count used for bucketing when a job is not given one."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int) -> Iterator[None]:
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``n``, then restore it.

    Aggregations feeding a join with a table of ``n`` buckets then shuffle
    straight into ``n`` partitions, so the join needs no second exchange.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    if int(before) == n:
        yield
        return
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _table_name(label: str) -> str:
    safe = "".join(ch if ch.isalnum() else "_" for ch in label)
    return f"rankflow_{safe}_{uuid.uuid4().hex[:12]}"


def _opened(spark: SparkSession, name: str) -> DataFrame:
    """The bucketed table ``name``, without its catalog entry.

    The plan keeps the table's files and buckets, so the entry is only needed
    to open it. Tables are external: their files stay.
    """
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int, label: str) -> DataFrame:
    """Write ``df`` as a parquet table bucketed by ``key`` and return the table.

    Two bucketed tables with the same bucket count join on their keys without
    any shuffle, which is what keeps the per-round ranking join local. The
    caller should hand in data already hash-partitioned by ``key`` into
    ``num_buckets`` partitions so each task writes exactly one bucket file.
    """
    name = _table_name(label)
    (df.write.mode("error").format("parquet")
       .bucketBy(num_buckets, key)
       .option("path", path).option("compression", "zstd").saveAsTable(name))
    return _opened(df.sparkSession, name)


def open_bucketed(spark: SparkSession, path: str, schema_ddl: str, key: str,
                  num_buckets: int, label: str) -> DataFrame:
    """Open an existing bucketed parquet folder (e.g. after a restart)."""
    name = _table_name(label)
    escaped = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) USING parquet "
        f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS "
        f"LOCATION '{escaped}'"
    )
    return _opened(spark, name)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small record of a run. It appears under its name only when it is complete."""
    fs, p = _fs_path(spark, path)
    unfinished = _fs_path(spark, f"{path}.{uuid.uuid4().hex[:12]}{UNFINISHED}")[1]
    out = fs.create(unfinished, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(unfinished, p):
        raise OSError(f"cannot write {path}")


def free_path(spark: SparkSession, path: str) -> str:
    """``path``, or a new name beside it where an earlier attempt has left something."""
    return f"{path}-{uuid.uuid4().hex[:12]}" if path_exists(spark, path) else path


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run has written itself."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def checksum(rows: DataFrame, columns: list[str], times: Column | None = None) -> tuple[int, ...]:
    """A number for the rows of a table, whatever their order. A row stands for ``times`` equal ones."""
    times = F.lit(1) if times is None else times
    h = F.xxhash64(*columns)
    # Three parts of the hash, so that the sums of trillions of rows fit 64 bits.
    parts = [F.sum(times * F.shiftright(h, 21 * i).bitwiseAND(F.lit((1 << 21) - 1))) for i in range(3)]
    return tuple(v or 0 for v in rows.agg(F.sum(times), *parts).first())


def run_dir(spark: SparkSession, work_dir: str, holds: Callable[[str], bool | None]) -> str:
    """The folder for the tables of a run: ``work_dir``, or a new one inside it after a run on another input.

    ``holds(folder)`` says whether the tables in a folder were made from the
    present input; None if it has none. Only the last run's folder is asked.
    """
    later = read_small_texts(spark, f"{work_dir}/inputs")
    last = later[max(later)] if later else work_dir
    if holds(last) is not False:
        return last
    folder = f"{work_dir}/input-{uuid.uuid4().hex[:12]}"
    write_small_text(spark, f"{work_dir}/inputs/{len(later) + 1:05d}.txt", folder)
    return folder


def saved_table(spark: SparkSession, work_dir: str, name: str, schema_ddl: str, key: str) -> DataFrame | None:
    """The table ``name`` that ``kept_table`` has written in ``work_dir``, if it has."""
    records = read_small_texts(spark, f"{work_dir}/tables")
    if f"{name}.json" not in records:
        return None
    saved = json.loads(records[f"{name}.json"])
    return open_bucketed(spark, saved["path"], schema_ddl, key, saved["buckets"], name)


def kept_table(spark: SparkSession, work_dir: str, name: str, schema_ddl: str, key: str,
               build: Callable[[], tuple[DataFrame, int]]) -> DataFrame:
    """A bucketed table of a run that is built once and reopened by later attempts.

    ``build`` returns the rows and their bucket count. They go to a fresh
    folder; a record written last names the folder and the count, so a table
    that a stopped attempt left half-written is never used.
    """
    saved = saved_table(spark, work_dir, name, schema_ddl, key)
    if saved is not None:
        return saved
    df, buckets = build()
    if buckets != default_partitions(spark):
        df = df.repartition(buckets, key)
    path = f"{work_dir}/{name}-{uuid.uuid4().hex[:12]}"
    table = write_bucketed(df, path, key, buckets, name)
    write_small_text(spark, f"{work_dir}/tables/{name}.json", json.dumps({"path": path, "buckets": buckets}))
    return table


def read_small_texts(spark: SparkSession, folder: str) -> dict[str, str]:
    """Contents of the small files directly inside ``folder``, by file name."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return {}
    jvm = spark.sparkContext._jvm
    found = {}
    for status in fs.listStatus(p):
        if status.isFile() and not status.getPath().getName().endswith(UNFINISHED):
            stream = fs.open(status.getPath())
            try:
                data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            finally:
                stream.close()
            found[status.getPath().getName()] = bytes(data).decode("utf-8")
    return found
