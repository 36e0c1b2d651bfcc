"""All lines of all text files below a folder, whatever the files are called."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """Files below ``folder`` that Spark leaves out: their name, or that of a folder they are in, begins with _ or ."""
    path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path_class(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, level = set(), folder.rstrip("/")
    while len(fs.globStatus(path_class(f"{level}/*")) or []):
        for entry in fs.globStatus(path_class(f"{level}/[_.]*")):
            name = entry.getPath().getName()
            if name.startswith("_") and "=" in name:
                continue  # a partition folder
            files = fs.listFiles(entry.getPath(), True)
            while files.hasNext():
                file = files.next()
                if file.getLen() > 0:
                    found.add(file.getPath().toUri().toString())
        level += "/*"
    return sorted(found)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line`` for every line below ``folder``. Lines end at LF, CR or CRLF.

    Spark skips files whose names begin with ``_`` or ``.``. These are read
    under other names that a view of the file system (Hadoop's ViewFs) gives
    them for this read alone.
    """
    file = F.col("_metadata.file_path")
    lines = (spark.read.option("recursiveFileLookup", "true").text(folder)
             .select(file.alias("file_name"), F.col("value").alias("line")))
    hidden = _hidden_files(spark, folder)
    if not hidden:
        return lines
    view = f"files-{uuid.uuid4().hex[:12]}"
    links = {f"fs.viewfs.mounttable.{view}.link./{i}": name for i, name in enumerate(hidden)}
    names = F.create_map(*[F.lit(v) for i, name in enumerate(hidden) for v in (f"viewfs://{view}/{i}", name)])
    more = spark.read.options(**links).text([f"viewfs://{view}/{i}" for i in range(len(hidden))])
    return lines.unionByName(more.select(names[file].alias("file_name"), F.col("value").alias("line")))
