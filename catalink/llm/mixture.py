"""Mixes sources to target weights along a training run, by a time-varying curriculum.

Every source has a weight and a slope: its demand for words at time t of the run
(0 to 1) is ``weight * (1 + slope * (2t - 1))``, so a positive slope moves the
source towards the end without changing its total.

* Targets: the sources share a budget of words by weight. A target stops at
  twice its source's size, and what that leaves is shared again by weight.
* Taking: a source's documents stand in a fixed random order on a line, each as
  long as its word count. Whole laps of the line are taken first, then the part
  that the target still needs; a document is in that part if its middle is.
  A source's total is thus off its target by half a document at most.
* Positions: the point of the line where a copy's middle lies is a share of the
  source's demand. The integral of the schedule, inverted, gives the time at
  which that share is reached, which is the copy's position in the run.

Running totals use 16,384 slices of the random order, so no source, however
large, is ever ordered in one task.

Results for special rows: null or empty texts have size 0, are never taken and
have no position; a null source is a source of its own, last by name; repeated
rows count each for itself; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.llm.tables import stored
from catalink.llm.words import word_count

WEIGHTS = (5.0, 2.0, 1.0)       # of the sources by name, repeating
SLOPES = (-0.5, 0.0, 0.5)       # likewise: heavy sources early, light ones late
BUDGET = 1.5                    # words of the mixture per word of the corpus
MOST_LAPS = 2                   # times a document may be taken
SLICE_BITS = 14
SEED = 20


def _cycle(values: tuple[float, ...], rank: Column) -> Column:
    return F.get(F.lit(list(values)), ((rank - 1) % len(values)).cast("int"))


def targets(sizes: DataFrame) -> DataFrame:
    """source, source_size, slope and target of every source; ``sizes`` has source, source_size.

    With shares in proportion to the weights, the sources that reach their cap
    are those with the least size per weight. In that order one running total
    tells where the caps end, so the sharing needs no repeated passes.
    """
    cap = MOST_LAPS * F.col("source_size")
    # One row per source, ordered as a whole: names decide the weights.
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    rows = (sizes.withColumn("rank", rank).withColumn("weight", _cycle(WEIGHTS, F.col("rank")))
            .withColumn("slope", _cycle(SLOPES, F.col("rank")))
            .withColumn("capped", F.coalesce(F.sum(cap).over(before), F.lit(0)))
            .withColumn("open_weight", F.sum("weight").over(Window.partitionBy())
                        - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("level", (BUDGET * F.sum("source_size").over(Window.partitionBy()) - F.col("capped"))
                        / F.col("open_weight")))
    # The first source whose share stays under its cap fixes the words per unit of weight for all after
    # it; those would by themselves come out lower.
    level = F.max(F.when(F.col("level") * F.col("weight") <= cap, F.col("level"))).over(Window.partitionBy())
    return rows.select("source", "source_size", "slope",
                       F.least(cap.cast("double"), F.coalesce(level * F.col("weight"), cap.cast("double"))).alias("target"))


def _time(share: Column, slope: Column) -> Column:
    """When a schedule with this slope has met ``share`` of its demand."""
    root = F.sqrt((1 - slope) * (1 - slope) + 4 * slope * share)
    return F.when(slope == 0, share).otherwise((root - (1 - slope)) / (2 * slope))


def _sized(docs: DataFrame, key: str, text: str, source: str, *more: Column) -> DataFrame:
    """id, source (in a struct, so that nulls meet), size and place in the random order of every row, and ``more``."""
    return (docs.select(F.col(key).alias("id"), F.struct(F.col(source).alias("name")).alias("source"),
                        word_count(F.col(text)).alias("size"), *more)
            .withColumn("spot", F.xxhash64("id", F.lit(SEED)))
            .withColumn("slice", F.shiftright("spot", 64 - SLICE_BITS)))


def _placed(rows: DataFrame) -> DataFrame:
    """Sized rows with source_size, target, copies and positions; all other columns stay."""
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    ordered = Window.partitionBy("source").orderBy("slice")
    starts = slices.withColumn("before", F.sum("words").over(ordered) - F.col("words")).select("source", "slice", "before")
    goals = targets(slices.groupBy(F.col("source.name").alias("source")).agg(F.sum("words").alias("source_size")))
    starts = starts.join(goals.withColumn("source", F.struct(F.col("source").alias("name"))), "source")
    # Row by row, as repeated rows share one spot and still take up a length each.
    line = Window.partitionBy("source", "slice").orderBy("spot", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.join(starts, ["source", "slice"])
              .withColumn("middle", F.col("before") + F.sum("size").over(line) - F.col("size") / 2))
    laps = F.floor(F.col("target") / F.col("source_size"))
    rest = F.col("target") - laps * F.col("source_size")
    copies = F.when(F.col("size") == 0, 0).otherwise(laps + F.when(F.col("middle") < rest, 1).otherwise(0)).cast("int")
    positions = F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda lap: _time(
        F.least((lap * F.col("source_size") + F.col("middle")) / F.col("target"), F.lit(1.0)), F.col("slope")))
    return placed.withColumn("copies", copies).withColumn(
        "positions", F.when(F.col("copies") > 0, positions).otherwise(F.array().cast("array<double>")))


def _run(copies: DataFrame) -> DataFrame:
    """``copies`` (with id, middle, size and the time ``at``) in training order: ``start`` counts the words before each."""
    copies = copies.withColumn("part", F.floor(F.col("at") * (1 << SLICE_BITS)))
    parts = copies.groupBy("part").agg(F.sum("size").alias("words"))
    before = parts.select("part", (F.sum("words").over(Window.orderBy("part")) - F.col("words")).alias("before"))
    line = Window.partitionBy("part").orderBy("at", "id", "source", "middle").rowsBetween(Window.unboundedPreceding, 0)
    return copies.join(before, "part").withColumn("start", F.col("before") + F.sum("size").over(line) - F.col("size"))


def planned(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Per row: key, size, source_size, target, taken (words), copies, positions and starts (one per copy).

    The mixture is laid out in training order; taken, copies and starts tell what it holds of each row.
    """
    rows = stored(_placed(stored(_sized(docs, key, text, source), "mixture-sizes")).select(
        "id", "source", "middle", "size", "source_size", "target", "positions"), "mixture-plan")
    # No two rows with words have the same middle in a source.
    row = F.struct("source", "middle", "size").alias("row")
    run = _run(rows.select("id", "source", "middle", "size", F.explode("positions").alias("at")))
    held = run.groupBy(row).agg(F.sum("size").alias("taken"), F.count("*").cast("int").alias("copies"),
                                F.array_sort(F.collect_list("start")).alias("starts"))
    return rows.withColumn("row", row).join(held, "row", "left").select(
        F.col("id").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("copies", F.lit(0)).alias("copies"), "positions",
        F.coalesce("starts", F.array().cast("array<bigint>")).alias("starts"))


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixture in training order: rows of ``docs``, one per copy, range-sorted by position.

    A document taken twice appears twice. Rows carry their columns along, so repeated keys do not multiply.
    """
    copies = _placed(_sized(docs, key, text, source, F.struct("*").alias("row"))).select(
        "row", "id", F.explode("positions").alias("at"))
    return copies.repartitionByRange("at", "id").sortWithinPartitions("at", "id").select("row.*")
