"""Intermediate tables of the text operators.

Results that several later steps read are written once, as Parquet, below the
shared folder named by ``spark.checkpoint.dir``: a lost executor then costs a
re-read and never a recomputation of the whole lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from catalink.sources.tables import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of this run and return the table read back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt over all shuffle partitions by ``key``, for steps that compute much on few bytes.

    Spark would merge such small partitions and leave the work to one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores where ``df`` has that column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
