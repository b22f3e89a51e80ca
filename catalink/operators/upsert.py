"""First-wins storage of supplier rows.

A row with a supplier key is stored only when it is the earliest message of
that (supplier, key) and the key is not stored already; key-less rows are
always stored. The earliest message per key comes from a grouped minimum
(partially aggregated before the shuffle), and rows meet it through an
equi-join on (supplier, key, msg_seq), so a key that holds a large share of
all rows is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_wins(rows: DataFrame, key: str, stored_keys: DataFrame | None = None) -> DataFrame:
    """``rows`` with a boolean ``stored`` column.

    ``rows`` carry ``msg_seq``, ``supplier_name`` and ``key``;
    ``stored_keys`` (``supplier_name``, ``key``) are keys already in the
    catalog, which win over every row.
    """
    has_key = F.col(key).isNotNull() & (F.col(key) != "")
    keyed = rows.filter(has_key)
    firsts = (keyed.groupBy("supplier_name", key).agg(F.min("msg_seq").alias("msg_seq"))
                   .withColumn("_first", F.lit(True)))
    if stored_keys is not None:
        firsts = firsts.join(stored_keys.select("supplier_name", key).distinct(),
                             ["supplier_name", key], "left_anti")
    out = rows.join(firsts, ["supplier_name", key, "msg_seq"], "left")
    return out.withColumn("stored", (~has_key) | F.coalesce(F.col("_first"), F.lit(False))).drop("_first")
