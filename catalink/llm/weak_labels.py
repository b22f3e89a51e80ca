"""Quality classifier taught by weak labels.

Several simple labellers look at a text and vote good, bad or nothing. Their
accuracies are unknown and they overlap, so expectation-maximisation estimates
them: from the votes alone it finds how often each labeller is right on good and
on bad texts, and with that the probability that a text is good. These posterior
labels train a linear scorer on hashed words, which then scores every text, also
those on which no labeller votes.

* Votes are counted by pattern, over all texts. There are at most three to the
  power of the number of labellers patterns, so estimation runs on a small table.
* One pass over the texts finds their votes and their hashed words; later steps read
  only these.
* The scorer is fitted on at most ``TRAINING_TEXTS`` texts, drawn by a hash of
  the key; votes, accuracies and scores cover every text.

Results for special rows: null and empty texts get no score and are not kept;
texts without a vote have the share of good texts as posterior; if the training
texts are all of one kind, the posterior itself is the score. Repeated rows get
equal results.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.llm.tables import stored
from catalink.llm.words import BREAK

TRAINING_TEXTS = 10_000
BUCKETS = 1 << 16       # hashed words of the scorer
ROUNDS = 200            # of expectation-maximisation, unless it settles before
KEEP_FROM = 0.5

GOOD, BAD, NONE = 1, 0, -1


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(NONE)


def _voted(texts: DataFrame) -> DataFrame:
    """``texts`` (id, text) as id, votes and features; null votes without a text.

    Each measure is a column of its own, so that its pattern runs once per text.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(x) > 20)
    words = F.array_remove(F.split(F.lower("text"), BREAK), "")
    measured = texts.select(
        "id", "text", F.length("text").alias("length"), F.coalesce(words, F.array().cast("array<string>")).alias("words"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>{}\[\]=_~^]")).alias("symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("capitals"),
        F.regexp_count("text", F.lit(r"[.!?](?=\s|$)")).alias("stops"),
        F.regexp_count("text", F.lit(r"(?<=\s)\p{Ll}{1,3}(?=\s)")).alias("small"),
        F.regexp_count("text", F.lit(r"[!?.](?:(?<=!)!|(?<=\?)\?|(?<=\.)\.\.)")).alias("marks"),  # !!, ?? and ...
        lines.alias("lines")).withColumn("n", F.greatest(F.size("words"), F.lit(1)))
    n, share = F.col("n"), {c: F.col(c) / F.col("n") for c in ("symbols", "stops", "small", "marks")}
    capitals = F.col("capitals") / F.col("length")
    repeated = 1 - F.size(F.array_distinct("lines")) / F.greatest(F.size("lines"), F.lit(1))
    votes = F.array(
        _vote(share["symbols"] > 0.1, (share["symbols"] < 0.01) & (n > 50)),
        _vote(capitals > 0.2, capitals < 0.06),
        _vote(share["stops"] < 0.005, (share["stops"] > 0.03) & (share["stops"] < 0.3)),
        _vote(share["small"] < 0.05, share["small"] > 0.15),
        _vote(share["marks"] > 0.05, F.lit(False)),
        _vote(repeated > 0.3, F.lit(False)),
        _vote(n < 20, n > 100),
    ).cast("array<int>")
    hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=BUCKETS, binary=True)
    return hashing.transform(measured).select("id", F.when(F.col("text").isNotNull(), votes).alias("votes"), "features")


def accuracies(patterns: list[tuple[list[int], int]]) -> tuple[float, list[list[dict[int, float]]]]:
    """Share of good texts, and each labeller's vote probabilities on bad and on good texts.

    ``patterns`` has each pattern of votes with its number of texts. The start
    assumes that labellers are mostly right, which also fixes which side is good.
    """
    n = len(patterns[0][0])
    prior, chance = 0.7, [[{BAD: 0.4, GOOD: 0.1, NONE: 0.5}, {BAD: 0.05, GOOD: 0.45, NONE: 0.5}] for _ in range(n)]
    total = sum(count for _, count in patterns)
    for _ in range(ROUNDS):
        weight = [0.0, 0.0]
        seen = [[{BAD: 0.5, GOOD: 0.5, NONE: 0.5} for _ in range(2)] for _ in range(n)]
        for pattern, count in patterns:
            p = posterior(pattern, prior, chance)
            for side, share in ((0, count * (1 - p)), (1, count * p)):
                weight[side] += share
                for i, vote in enumerate(pattern):
                    seen[i][side][vote] += share
        chance = [[{v: c / (weight[side] + 1.5) for v, c in seen[i][side].items()} for side in (0, 1)] for i in range(n)]
        before, prior = prior, min(max(weight[1] / total, 1e-6), 1 - 1e-6)
        if abs(prior - before) < 1e-9:
            break
    return prior, chance


def posterior(pattern: list[int], prior: float, chance: list[list[dict[int, float]]]) -> float:
    """Probability that a text with these votes is good."""
    bad, good = 1 - prior, prior
    for i, vote in enumerate(pattern):
        bad, good = bad * chance[i][0][vote], good * chance[i][1][vote]
    return good / (good + bad)


def scored(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, posterior (of the votes), score (of the trained scorer) and kept."""
    some = F.length(F.btrim(F.coalesce(F.col(text), F.lit("")))) > 0
    texts = docs.select(F.col(key).alias("id"), F.when(some, F.col(text)).alias("text"))
    voted = stored(_voted(texts), "weak-votes")
    patterns = [(r["votes"], r["count"]) for r in voted.filter("votes is not null").groupBy("votes").count().collect()]
    if not patterns:
        return texts.select(F.col("id").alias(key), F.lit(None).cast("double").alias("posterior"),
                            F.lit(None).cast("double").alias("score"), F.lit(False).alias("kept"))
    prior, chance = accuracies(patterns)
    known = F.create_map(*(F.lit(x) for pattern, _ in patterns
                           for x in ("".join(map(str, pattern)), posterior(pattern, prior, chance))))
    rows = voted.withColumn("posterior", F.try_element_at(known, F.array_join("votes", "")))

    drawn = rows.filter("votes is not null").select("id").orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS)
    sample = rows.filter("votes is not null").join(drawn.distinct(), "id").select("features", F.col("posterior").alias("good"))
    # A text that is good with probability p teaches both sides, with weights p and 1 - p.
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
                              F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight"))))
    lessons = stored(sample.select("features", sides.alias("side")).select("features", "side.*").filter("weight > 0.001"),
                     "weak-lessons")
    if lessons.select("label").distinct().count() < 2:
        result = rows.withColumn("score", F.col("posterior"))
    else:
        model = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=30).fit(lessons)
        result = model.transform(rows).withColumn(
            "score", F.when(F.col("votes").isNotNull(), F.get(vector_to_array("probability"), F.lit(1))))
    return result.select(F.col("id").alias(key), "posterior", "score",
                         F.coalesce(F.col("score") >= KEEP_FROM, F.lit(False)).alias("kept"))
