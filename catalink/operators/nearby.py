"""Counting rows around positions without pairing all rows with each other.

Positions fall into small cubes of an earth-centred grid. A cube that lies wholly
within the distance of another counts as one number, whatever it holds; only cubes
on the rim are looked at position by position. The number of cubes around a position
is bounded by geometry, so a crowded place costs its distinct positions, not its pairs
of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.functions.geo import earth_distance_m
from catalink.operators.blocking import neighbours, with_cells
from catalink.operators.rounds import _save

STEPS = 8  # cubes along the distance
AXES = "xyz"


def count_within(asked: DataFrame, points: DataFrame, group: list[str], distance_m: float, earth_radius: float,
                 work: str) -> DataFrame:
    """How many rows of its group lie within ``distance_m`` (inclusive) of each asked position, as ``near``.

    ``asked`` and ``points`` carry the columns ``group``, ``latitude`` and ``longitude``; ``points`` also ``n``, the
    rows at that position. ``asked`` may carry ``need``, one number per group: ``near`` is then only sure to be on
    the right side of it, which spares most looks at single positions. Returns the distinct asked positions.
    """
    place, cube, other = [*group, "latitude", "longitude"], [f"_c{a}" for a in AXES], [f"_o{a}" for a in AXES]
    block = [f"_b{a}" for a in AXES]
    size = distance_m / STEPS
    if "need" not in asked.columns:
        asked = asked.withColumn("need", F.lit(None).cast("bigint"))
    ask = _save(with_cells(asked.select(*place, "need").distinct(), "latitude", "longitude", size, earth_radius), f"{work}/asked")
    held = _save(with_cells(points.groupBy(*place).agg(F.sum("n").alias("n")), "latitude", "longitude", size, earth_radius)
                 .withColumnsRenamed(dict(zip(cube, other))), f"{work}/held")

    # Cubes with the cubes near them: blocks of cubes are as wide as the distance, so neighbouring blocks hold all.
    around = ask.select(*group, "need", *cube).distinct().withColumn("_d", F.explode(neighbours())).select(
        *group, "need", *cube, *[(F.floor(F.col(f"_c{a}") / STEPS) + F.col(f"_d.d{a}")).alias(f"_b{a}") for a in AXES])
    sums = held.groupBy(*group, *other).agg(F.sum("n").alias("n")).withColumns(
        {f"_b{a}": F.floor(F.col(f"_o{a}") / STEPS) for a in AXES})
    gap = F.sqrt(sum((F.pow(F.col(c) - F.col(o), 2) for c, o in zip(cube, other)), F.lit(0.0)))
    reach = 2 * earth_radius * math.sin(distance_m / (2 * earth_radius)) / size
    margin = math.sqrt(3) + 1e-3  # of two positions against the centres of their cubes
    pairs = _save(around.join(sums, [*group, *block]).withColumn("gap", gap).filter(F.col("gap") <= reach + margin)
                  .select(*group, "need", *cube, *other, "n", (F.col("gap") <= reach - margin).alias("whole")), f"{work}/cubes")

    counted = _save(pairs.groupBy(*group, *cube).agg(
        F.max("need").alias("need"), F.sum(F.when(F.col("whole"), F.col("n")).otherwise(0)).alias("sure"),
        F.sum(F.when(F.col("whole"), 0).otherwise(F.col("n"))).alias("rim")), f"{work}/counted")
    open_cubes = counted.filter((F.col("rim") > 0) & (F.col("need").isNull() | (
        (F.col("sure") < F.col("need")) & (F.col("sure") + F.col("rim") >= F.col("need")))))
    rim = pairs.filter(~F.col("whole")).join(open_cubes.select(*group, *cube), [*group, *cube], "left_semi").select(*group, *cube, *other)
    there = held.select(*group, *other, F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "n")
    exact = (ask.select(*place, *cube).join(rim, [*group, *cube]).join(there, [*group, *other])
             .filter(earth_distance_m(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"), earth_radius) <= distance_m)
             .groupBy(*place).agg(F.sum("n").alias("exact")))
    return (ask.join(counted.drop("need"), [*group, *cube], "left").join(exact, place, "left")
            .select(*place, "need", (F.coalesce("sure", F.lit(0)) + F.coalesce("exact", F.lit(0))).cast("bigint").alias("near")))
