"""Leader rounds: which nodes found a master when nodes are taken in order.

Node *n* founds iff none of its blockers (earlier nodes joined to it by an
edge) founds. Taken one by one in order this is sequential; it equals the
lexicographically first maximal independent set of the edge graph, which is
decided in rounds (Blelloch, Fineman and Shun, 2012):

* a node with a founding blocker does not found;
* a node whose blockers have all been decided (and none founds) founds.

Each round is two joins over the live edges; decided nodes and dead edges
drop out, so rounds get cheaper. The number of rounds is bounded by the
longest chain of dependent nodes, not by the data size. Round state is
written to the shared work folder, which cuts lineage and survives executor
loss.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AT_ONCE = 4     # steps that run at the same time


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def side_by_side(spark: SparkSession, *steps: Callable) -> list:
    """Results of steps that do not need each other. They run at the same time, since the small jobs of one step
    leave most of a cluster idle."""
    with ThreadPoolExecutor(AT_ONCE) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def leaders(nodes: DataFrame, edges: DataFrame, work: str) -> DataFrame:
    """Decide founders.

    ``nodes``: ``node`` (long, unique) and ``fixed`` (true for nodes that
    are founders already, e.g. stored masters). ``edges``: ``src``, ``dst``
    with ``src`` ordered before ``dst``. Returns ``node``, ``founder``
    (boolean) for every node.
    """
    spark = nodes.sparkSession
    fixed = nodes.filter("fixed").select("node")
    undecided = _save(nodes.filter(~F.col("fixed")).select("node"), f"{work}/u0")
    live = _save(edges.select("src", "dst").join(undecided.withColumnRenamed("node", "dst"),
                                                 "dst", "left_semi").distinct(), f"{work}/e0")
    new_founders = fixed
    decided_paths = []
    r = 0
    while True:
        r += 1
        # Nodes with a founding blocker do not found.
        losers = (live.join(new_founders.withColumnRenamed("node", "src"), "src", "left_semi")
                      .select(F.col("dst").alias("node")).distinct())
        losers = _save(losers, f"{work}/n{r}")
        undecided = undecided.join(losers, "node", "left_anti")
        # Edges from decided sources are spent: founder sources made their
        # targets losers, loser sources never block.
        live = (live.join(new_founders.withColumnRenamed("node", "src"), "src", "left_anti")
                    .join(losers.withColumnRenamed("node", "src"), "src", "left_anti")
                    .join(losers.withColumnRenamed("node", "dst"), "dst", "left_anti"))
        live = _save(live, f"{work}/e{r}")
        # Nodes whose blockers are all decided (no live in-edge) found.
        winners = _save(undecided.join(live.select(F.col("dst").alias("node")), "node", "left_anti"),
                        f"{work}/f{r}")
        undecided = _save(undecided.join(winners, "node", "left_anti"), f"{work}/u{r}")
        decided_paths.append((f"{work}/f{r}", True))
        decided_paths.append((f"{work}/n{r}", False))
        new_founders = winners
        if undecided.isEmpty():
            break
    parts = [spark.read.parquet(p).withColumn("founder", F.lit(flag)) for p, flag in decided_paths]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.unionByName(fixed.withColumn("founder", F.lit(True)))
