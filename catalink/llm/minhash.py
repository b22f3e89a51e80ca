"""Near-duplicate groups of texts by an LSH forest over MinHash signatures.

A text is its set of distinct five-word shingles (A-Z lower-cased). Two texts
are linked when their sets have a Jaccard similarity of 0.75 or more, and a
group is everything that links reach.

* Texts with the same set share one representative; only representatives go on.
* Each representative gets a signature of 200 MinHash values. The forest keeps
  40 sorted orders. A text's key in an order is eight of its values, one byte
  each, so that sorting by key puts similar texts side by side.
* Texts whose keys agree in the first five values form a region. No two orders
  share any of these five, so their misses are independent: a pair at similarity
  0.75 misses all regions about once in 50,000. Neighbours by longest common
  prefix, and each text with the region's first one, are candidates.
* Candidates whose sketches make a link likely are confirmed on the full sets.
  A sketch takes the least shingle of each of 512 value ranges, so it tells
  similar texts apart more sharply than a signature; only texts that share a
  region get one. Where a region still holds several groups afterwards, it is
  searched in full: the sketches of its different groups are compared, and every
  likely link is confirmed.
* That search leaves out pairs that cannot be linked. Shingles that no other text
  has count against a link; of two linked texts, at least one shares six sevenths
  of its shingles with others. Only such texts are compared with the rest of
  their region, in blocks of bounded size that are dealt over all tasks.

Results for special rows: texts without words have an empty set and stay alone;
texts under five words are one shingle; null keys are not supported. Repeated
rows with one key count as one text. Extra columns do not take part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.llm.graph import components
from catalink.llm.tables import dealt, free_name, stored
from catalink.llm.words import Words, fingerprints, mix, runs

SHINGLE = 5
SIMILAR = 75            # percent of the union that the intersection must reach
ORDERS = 40             # sorted orders of a signature
KEY_VALUES = 8          # values in a key, one byte each
REGION_VALUES = 5       # values of a key that texts of one region share
REGION_BITS = 8 * (KEY_VALUES - REGION_VALUES)  # key bits left out of a region
VALUES = ORDERS * REGION_VALUES                 # MinHash values of a signature
RANGES = 512            # value ranges of a sketch
#: Pairs are confirmed from this share of equal ranges on, among those that either text fills.
#: At similarity 0.75 the share has that mean and a deviation of 0.019 at most, so a linked
#: pair falls short about once in a hundred million times.
LIKELY_SHARE = 0.64
BLOCK_TEXTS = 2048      # texts on each side of a block, about
ALL_SIDE, NEAR_SIDE, BOTH_SIDES = 0, 1, 2

_ODD = mix(np.arange(1, VALUES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_FLIP = mix(np.arange(1001, VALUES + 1001, dtype=np.uint64)).astype(np.uint32)
_LOW_ENDS = np.arange(RANGES, dtype=np.uint64) << np.uint64(64 - RANGES.bit_length() + 1)
#: Every order has region values of its own; those that only sort within a region are the next order's.
_ORDER = (np.arange(ORDERS)[:, None] * REGION_VALUES + np.arange(KEY_VALUES)) % VALUES


def _shingles(words: Words, i: int, grams: np.ndarray) -> np.ndarray:
    """Sorted distinct shingles of text ``i`` of a slice."""
    a, b = words.bounds[i], words.bounds[i + 1]
    if b - a >= SHINGLE:
        return np.unique(grams[a:b - SHINGLE + 1])
    return runs(words.hashes[a:b], b - a, 99) if b > a else np.zeros(0, np.uint64)


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of each text of an array."""
    for words in fingerprints(texts, lower=True):
        grams = runs(words.hashes, SHINGLE, 5)
        for i in range(len(words.bounds) - 1):
            yield _shingles(words, i, grams)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of a set, one byte each."""
    short, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for a in range(0, len(short), 512):
        part = short[a:a + 512]
        np.minimum(least, ((part[None, :] ^ _FLIP[:, None]) * _ODD[:, None]).min(axis=1), out=least)
    return (mix(least.astype(np.uint64)) & np.uint64(0xFF)).astype(np.uint8)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, signatures = [], [], []
        for s in _sets(batch.column("text")):
            sizes.append(len(s))
            prints.append(np.array([np.bitwise_xor.reduce(mix(s)), s.sum(dtype=np.uint64)]).tobytes() if len(s) else None)
            signatures.append(_signature(s).tobytes() if len(s) else None)
        yield pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                               pa.array(signatures, pa.binary())], ["id", "n_shingles", "print", "signature"])


def signed(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """id, number of shingles, fingerprint of the whole set and signature of every row."""
    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        _sign, "id long, n_shingles long, print binary, signature binary")


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = np.uint64(256) ** np.arange(KEY_VALUES - 1, -1, -1, dtype=np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, VALUES)
        keys = (values[:, _ORDER].astype(np.uint64) * weights).sum(axis=2, dtype=np.uint64)
        yield pa.record_batch([
            pa.array(np.repeat(batch.column("id").to_numpy(), ORDERS)),
            pa.array(np.tile(np.arange(ORDERS, dtype=np.int64), batch.num_rows)),
            pa.array(keys.ravel().view(np.int64))], ["id", "tree", "key"])


def _regions(signatures: DataFrame) -> DataFrame:
    """Members of every region with two texts or more: id, key, region, first (its smallest id)."""
    rows = signatures.select("id", "signature").mapInArrow(_forest, "id long, tree long, key long").select(
        "id", "key", F.xxhash64("tree", F.shiftright("key", REGION_BITS)).alias("region"))
    region = Window.partitionBy("region")
    return (rows.withColumn("n", F.count("*").over(region)).withColumn("first", F.min("id").over(region))
            .filter("n > 1").drop("n"))


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The least shingle in each value range of a sorted set, one byte each; 0 where a range is empty."""
    ends = np.append(np.searchsorted(shingles, _LOW_ENDS), len(shingles))
    filled = ends[:-1] < ends[1:]
    out = np.zeros(RANGES, np.uint8)
    out[filled] = 1 + shingles[ends[:-1][filled]] % np.uint64(255)
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sketches = [], []
        for s in _sets(batch.column("text")):
            sizes.append(len(s))
            sketches.append(_sketch(s).tobytes())
        yield pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())],
                              ["id", "n_shingles", "sketch"])


def _ones(flags: np.ndarray) -> np.ndarray:
    """The number of true values in every row; counts eight at once."""
    return np.bitwise_count(flags.view(np.uint64)).sum(axis=1, dtype=np.int64)


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the sketches in the rows of ``a`` and ``b`` make a link likely."""
    return _ones((a == b) & (a > 0)) >= LIKELY_SHARE * _ones((a | b) > 0)


def _keep_alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, RANGES) for c in ("s", "r_s"))
            yield batch.select(["a", "b"]).filter(pa.array(_alike(a, b)))


def _likely(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs whose sketches make a link likely."""
    left = members.select(F.col("id").alias("a"), F.col("sketch").alias("s"))
    right = members.select(F.col("id").alias("b"), F.col("sketch").alias("r_s"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "s", "r_s").mapInArrow(
        _keep_alike, "a long, b long")


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for s, r in zip(_sets(batch.column("text")), _sets(batch.column("r_text"))):
            both = len(np.intersect1d(s, r, assume_unique=True))
            linked.append(100 * both >= SIMILAR * (len(s) + len(r) - both))
        yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())], ["a", "b", "linked"])


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs with ``linked``: whether their full sets are similar enough."""
    left = texts.select(F.col("id").alias("a"), "text")
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("r_text"))
    return stored(dealt(pairs.select("a", "b"), "a").join(left, "a").join(right, "b").select("a", "b", "text", "r_text")
                  .mapInArrow(_confirm, "a long, b long, linked boolean"), "minhash-links")


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, s in zip(batch.column("id").to_pylist(), _sets(batch.column("text"))):
            yield pa.record_batch([pa.array(s.view(np.int64)), pa.array(np.full(len(s), i))], ["shingle", "id"])


def _shared(members: DataFrame, bodies: DataFrame) -> DataFrame:
    """``members`` with ``shared``, how many of a text's shingles any other of ``bodies`` has, and ``near``.

    Two texts have at most the smaller ``shared`` in common. Where both lack ``near``, that is
    too little for a link, so of two linked texts at least one is ``near``.
    """
    own = (bodies.select("id", "text").mapInArrow(_shingle_rows, "shingle long, id long").groupBy("shingle")
           .agg(F.count("*").alias("n"), F.min("id").alias("id")).filter("n = 1").groupBy("id").agg(F.count("*").alias("own")))
    shared = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    return members.join(own, "id", "left").withColumn("shared", shared).drop("own").withColumn(
        "near", (100 + SIMILAR) * F.col("shared") >= 2 * SIMILAR * F.col("n_shingles"))


def _across(frame: pd.DataFrame) -> pd.DataFrame:
    """Likely links between the different groups of a block: its near texts against all.

    A pair that shares several regions is reported in the least of them only.
    """
    values = np.frombuffer(b"".join(frame["sketch"]), np.uint8).reshape(-1, RANGES)
    ids, labels, near, size, shared, side = (frame[c].to_numpy() for c in ("id", "label", "near", "n_shingles", "shared", "side"))
    ours, others = np.flatnonzero(side != ALL_SIDE), np.flatnonzero(side != NEAR_SIDE)
    region, regions = frame["region"].to_numpy(), [set(x.tolist()) for x in frame["regions"]]
    found = [np.zeros((0, 2), np.int64)]
    for k in range(0, len(ours), 256):
        a, b = ours[k:k + 256, None], others[None, :]
        open_ = (labels[a] != labels[b]) & (~near[b] | (ids[b] > ids[a]))  # two near texts meet twice
        open_ &= (100 + SIMILAR) * np.minimum(shared[a], shared[b]) >= SIMILAR * (size[a] + size[b])
        i, j = np.nonzero(open_)
        i, j = a[i, 0], others[j]
        for p in range(0, len(i), 1 << 14):
            x, y = i[p:p + (1 << 14)], j[p:p + (1 << 14)]
            hit = _alike(values[x], values[y]) & (region[x] == region[y])
            hit[hit] = [min(regions[s] & regions[r]) == region[s] for s, r in zip(x[hit].tolist(), y[hit].tolist())]
            found.append(np.sort(np.stack([ids[x[hit]], ids[y[hit]]], axis=1), axis=1))
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def _labels(ids: DataFrame, links: DataFrame) -> DataFrame:
    """id, label (smallest id that links reach) of every id."""
    found = components(links.filter("linked").select("a", "b"))
    return stored(ids.join(found, "id", "left").select("id", F.coalesce("label", "id").alias("label")), "minhash-labels")


def _groups(texts: DataFrame, signatures: DataFrame) -> DataFrame:
    """id, label of all representatives that share a region with another."""
    regions = stored(_regions(signatures), "minhash-regions")
    bodies = stored(texts.join(regions.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "minhash-texts")
    members = stored(bodies.mapInArrow(_sketches, "id long, n_shingles long, sketch binary"), "minhash-members")
    ids = members.select("id")
    labels = ids.withColumn("label", F.col("id"))
    tested = None
    for search in (_leaders, _neighbours, _rest):
        pairs = search(regions, members, labels, bodies)
        if tested is not None:
            pairs = pairs.join(tested.select("a", "b"), ["a", "b"], "left_anti")
        links = _confirmed(pairs, bodies)
        tested = links if tested is None else tested.union(links)
        labels = _labels(ids, tested)
    return labels


def _leaders(regions: DataFrame, members: DataFrame, labels: DataFrame, bodies: DataFrame) -> DataFrame:
    """Each text with the smallest id of all its regions: enough to join most groups at once."""
    pairs = regions.groupBy(F.col("id").alias("b")).agg(F.min("first").alias("a")).filter("a < b")
    return _likely(pairs, members)


def _neighbours(regions: DataFrame, members: DataFrame, labels: DataFrame, bodies: DataFrame) -> DataFrame:
    """Neighbours by common prefix, and a region's first text, where their groups still differ."""
    whole = Window.partitionBy("region")
    me = F.struct("id", "label")
    rows = (regions.join(labels, "id")
            .withColumn("near", F.array(F.lag(me).over(whole.orderBy("key", "id")), F.min(me).over(whole)))
            .withColumn("near", F.filter("near", lambda x: x["label"] != F.col("label"))).filter(F.size("near") > 0))
    pairs = rows.select("id", F.explode("near").alias("x")).select(
        F.least("id", "x.id").alias("a"), F.greatest("id", "x.id").alias("b")).distinct()
    return _likely(pairs, members)


def _rest(regions: DataFrame, members: DataFrame, labels: DataFrame, bodies: DataFrame) -> DataFrame:
    """All likely links left in regions that still hold several groups."""
    rows = regions.select("id", "region").join(labels, "id")
    mixed = rows.groupBy("region").agg(F.count("*").alias("n"), F.min("label").alias("x"), F.max("label").alias("y"))
    rows = stored(rows.join(mixed.filter("n > 2 and x <> y").select("region"), "region"), "minhash-mixed")
    ids = rows.groupBy("id").agg(F.collect_set("region").alias("regions"))
    marked = stored(_shared(members.join(ids, "id"), bodies.join(ids, "id", "left_semi")), "minhash-shared")
    return _blocks(rows, marked).groupBy("block").applyInPandas(_across, "a long, b long").distinct()


def _blocks(rows: DataFrame, marked: DataFrame) -> DataFrame:
    """The texts of each region in blocks: a part of its near texts, and a part of all its texts.

    Together the blocks of a region hold every pair with a near text; ``side`` tells the parts apart.
    """
    near = rows.join(marked.select("id", "near"), "id")
    parts = near.groupBy("region").agg(
        F.ceil(F.count("*") / BLOCK_TEXTS).alias("all_parts"), F.ceil(F.count_if("near") / BLOCK_TEXTS).alias("near_parts"))
    near = near.join(parts.filter("near_parts > 0"), "region")
    spot, whole = F.xxhash64("id", F.lit(5)), F.col("all_parts") == 1
    def part(n: str) -> Column:
        return F.array(F.pmod(spot, n))
    def every(n: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    def placed(some: DataFrame, x: Column, y: Column, side: Column) -> DataFrame:
        return (some.select("id", "label", "region", side.alias("side"), x.alias("x"), F.explode(y).alias("y"))
                .select("id", "label", "side", "region", F.explode("x").alias("x"), "y")
                .select("id", "label", "side", "region", F.xxhash64("region", "x", "y").alias("block")))
    # In a region of one block, a near text stands for both sides.
    rows = placed(near, part("all_parts"), every("near_parts"), F.when(whole & F.col("near"), BOTH_SIDES).otherwise(ALL_SIDE)).union(
        placed(near.filter(F.col("near") & ~whole), every("all_parts"), part("near_parts"), F.lit(NEAR_SIDE)))
    return dealt(rows.join(marked, "id"), "block")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_shingles, component_id (smallest key of the group) and kept, one row per key."""
    rows = stored(signed(docs, key, text), "minhash-signatures").dropDuplicates(["id"])
    first = rows.filter("n_shingles > 0").groupBy("print").agg(F.min("id").alias("first"))
    heads = stored(rows.join(first, F.col("id") == F.col("first"), "left_semi").select("id", "signature"), "minhash-heads")
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    labels = _groups(texts, heads)
    placed = rows.join(first, "print", "left").select("id", "n_shingles", F.coalesce("first", "id").alias("first"))
    named = placed.join(labels.select(F.col("id").alias("first"), "label"), "first", "left")
    label = F.coalesce("label", "first")
    return named.select(F.col("id").alias(key), "n_shingles", label.alias("component_id"), (label == F.col("id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each group, with the group's smallest key; columns unchanged."""
    own = free_name(docs, "kept_id")
    kept = near_duplicates(docs, key, text).filter("kept").select(F.col(key).alias(own))
    return docs.join(kept, F.col(key) == F.col(own), "left_semi").dropDuplicates([key])
