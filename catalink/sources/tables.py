"""Access to the parquet tables of a data folder and to a scratch area."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CITY_COLUMNS = ["id", "supplier_id", "city_code", "city_name", "name",
                "state_code", "country_code", "meta"]
HOTEL_COLUMNS = ["id", "supplier_id", "supplier_hotel_id", "name", "address",
                 "zone_code", "city_code", "state_code", "country_code", "stars", "type"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def messages(df: DataFrame) -> DataFrame:
    """One row per msg_seq: a message delivered twice repeats its row exactly.

    JSON fields of a message may repeat a key; the last value counts.
    Cleaning takes many expressions: Java leaves generated methods above 8,000
    bytes uncompiled, so Spark is told to generate smaller ones instead.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df.sparkSession.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    return df.dropDuplicates(["msg_seq"])


def city_messages(spark: SparkSession, root: str) -> DataFrame:
    return messages(read_table(spark, root, "city_feed_raw"))


def hotel_messages(spark: SparkSession, root: str) -> DataFrame:
    return messages(read_table(spark, root, "hotel_feed_raw"))


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and snapshots below it so that lineage is
    cut on storage every executor can reach. Only a session on a local master
    may leave it unset: it then gets a temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        path = tempfile.mkdtemp(prefix="catalink-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared work folder."""
    return f"{work_root(spark)}/catalink/{job}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file atomically: write aside, then rename. An existing one is an error."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(target) or not fs.rename(tmp, target):
        raise FileExistsError(path)


def last_file(spark: SparkSession, folder: str, suffix: str) -> str | None:
    """The file of a folder that is last by name among those with this suffix, None without any."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = [f.getPath().toString() for f in fs.listStatus(path)]
    return max((n for n in names if n.endswith(suffix)), default=None)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, None when it is absent."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file rather than a folder of files."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(jpath).isFile())
