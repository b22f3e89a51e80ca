"""Removes passages that an earlier document holds already, by relative Lempel-Ziv parsing.

The reference is the corpus in key order: a document is parsed against all
documents with smaller keys. Content-defined anchors cut every text into
overlapping phrases, and each phrase goes to the one reference block that could
hold it. A block is a slice of the index by anchor, so together the blocks cover
every earlier text while each phrase is looked up once.

* A phrase is all 13-word windows with the same anchor, the least six-word
  fingerprint inside the window. Equal windows have equal anchors.
* Phrases that the reference holds word for word are repeats in all their windows.
  They stand in for longest factors: overlapping phrases cover the same words as the
  factor that they make up, which is never built.
* At factor boundaries a phrase matches only in part. Phrases that share their
  anchor with another text, but not their whole wording, are therefore checked
  window by window.

Every repeat covers 13 words; covered words are removed. Windows are judged on
the input, so a passage stays exactly where it appears first.

Results for special rows: null texts and texts of under 13 words lose nothing;
null keys are not supported; rows that share one key are one document's copies
and do not remove each other's words. Extra columns do not take part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catalink.llm.tables import stored
from catalink.llm.words import BLANKS, fingerprints, mix, runs

WINDOW = 13
ANCHOR = 6
SPREAD = WINDOW - ANCHOR + 1    # anchors a window can have
BLOCK_PHRASES = 1 << 19         # phrases a reference block should hold

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def _phrases(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, wording, first window and number of windows of every phrase of a slice of texts."""
    n = len(hashes) - WINDOW + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    grams = runs(hashes, ANCHOR, 77)
    least, place = grams[:n].copy(), np.arange(n)
    for j in range(1, SPREAD):
        better = grams[j:j + n] < least
        least[better] = grams[j:j + n][better]
        place[better] = np.flatnonzero(better) + j
    inside = text[:n] == text[WINDOW - 1:]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | (place[1:] != place[:-1])
    first = np.flatnonzero(opens)
    if not len(first):
        return _phrases(hashes[:0], text)
    counts = np.add.reduceat(inside[first[0]:].astype(np.int64), first - first[0])
    wording = (counts.astype(np.uint64) << _U(8)) + (place[first] - first).astype(np.uint64)
    for j in range(WINDOW + SPREAD - 1):
        reach = j < counts + WINDOW - 1
        wording[reach] = (wording[reach] + hashes[first[reach] + j]) * _STEP
    return least[first], mix(wording), first, counts


def _parse(blocks: int):
    """Cut texts into phrases and deal them to the reference blocks, packed per block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for w in fingerprints(batch.column("text")):
                anchor, wording, first, counts = _phrases(w.hashes, w.text)
                text = w.text[first]
                held.append((anchor, wording, ids[w.first + text], (first - w.bounds[text]).astype(np.uint32),
                             counts.astype(np.uint8)))
                if sum(len(x[0]) for x in held) > BLOCK_PHRASES:
                    yield from _dealt(held, blocks)
                    held = []
        yield from _dealt(held, blocks)
    return run


def _dealt(held: list[tuple[np.ndarray, ...]], blocks: int) -> Iterator[pa.RecordBatch]:
    if not held:
        return
    columns = [np.concatenate(x) for x in zip(*held)]
    block = (mix(columns[0]) % _U(blocks)).astype(np.int32)
    order = np.lexsort((columns[2], block))
    columns, block = [x[order] for x in columns], block[order]
    cuts = np.flatnonzero(np.diff(block, prepend=-1))
    if len(cuts):
        parts = [pa.array([x.tobytes() for x in np.split(c, cuts[1:])], pa.binary()) for c in columns]
        yield pa.record_batch([pa.array(block[cuts]), *parts], ["block", "anchor", "wording", "id", "start", "windows"])


def _look_up(table: pa.Table) -> pa.Table:
    """Phrases of one block that an earlier document holds, and those to check window by window."""
    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    anchor, wording, ids = column("anchor", np.uint64), column("wording", np.uint64), column("id", np.int64)
    order = np.lexsort((ids, wording, anchor))
    anchor, wording, ids = anchor[order], wording[order], ids[order]
    new_anchor = np.diff(anchor, prepend=~anchor[:1]) != 0
    new_wording = new_anchor | (np.diff(wording, prepend=~wording[:1]) != 0)
    first_id = ids[new_wording][np.cumsum(new_wording) - 1]
    repeated = ids > first_id
    group = np.cumsum(new_anchor) - 1
    cuts = np.flatnonzero(new_anchor)
    several = np.add.reduceat(new_wording.astype(np.int64), cuts) > 1
    shared = several & (np.minimum.reduceat(ids, cuts) < np.maximum.reduceat(ids, cuts))
    keep = repeated | shared[group]
    start, windows = column("start", np.uint32)[order][keep], column("windows", np.uint8)[order][keep]
    return pa.table({"id": ids[keep], "start": start.astype(np.int32), "windows": windows.astype(np.int32),
                     "repeated": repeated[keep]})


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the phrases to check: fingerprints, document and first word."""
    for batch in batches:
        ids, spans = batch.column("id").to_numpy(), batch.column("spans")
        sizes = np.diff(spans.offsets.to_numpy())
        start, windows = (spans.flatten().field(c).to_numpy() for c in ("start", "windows"))
        row = np.repeat(np.arange(len(ids)), sizes)
        for w in fingerprints(batch.column("text")):
            mine = (row >= w.first) & (row < w.first + len(w.bounds) - 1)
            if not mine.any():
                continue
            at, n, owner = start[mine].astype(np.int64), windows[mine], row[mine]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            place, owner = np.repeat(at, n) + within, np.repeat(owner, n)
            word = place + w.bounds[owner - w.first]
            yield pa.record_batch([
                pa.array(runs(w.hashes, WINDOW, 13)[word].view(np.int64)), pa.array(runs(w.hashes, WINDOW, 31)[word].view(np.int64)),
                pa.array(ids[owner]), pa.array(place.astype(np.int32))], ["h", "g", "id", "start"])


def _cleared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the covered words out of each text; separators go with the word before them. Other columns stay."""
    for batch in batches:
        others = [c for c in batch.schema.names if c not in ("text", "spans")]
        texts, removed, n_words, digests, cores = [], [], [], [], batch.column("text").to_pylist()
        for text, spans in zip(cores, batch.column("spans").to_pylist()):
            raw = (text or "").encode()
            words = raw.split()
            gone = np.zeros(len(words) + 1, np.int64)
            for s in spans or ():
                gone[s["start"]] += 1
                gone[min(s["start"] + s["windows"] + WINDOW - 1, len(words))] -= 1
            keep = np.cumsum(gone[:-1]) == 0
            kept = [w for w, k in zip(words, keep) if k]
            n_words.append(len(words))
            removed.append(len(words) - len(kept))
            digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            texts.append(text if len(kept) == len(words) else _joined(raw, words, keep))
        yield pa.record_batch([*(batch.column(c) for c in others), pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()),
                               pa.array(digests, pa.string()), pa.array(texts, pa.string())],
                              [*others, "n_words", "n_removed", "kept_sha256", "kept_text"])


def _joined(raw: bytes, words: list[bytes], keep: np.ndarray) -> str:
    """The kept words with the separators that follow them."""
    out, at = [], 0
    for word, k in zip(words, keep):
        begin = raw.index(word, at)
        at = begin + len(word)
        end = at
        while end < len(raw) and raw[end:end + 1] in _SEPARATORS:
            end += 1
        if k:
            out.append(raw[begin:end])
        at = end
    return b"".join(out).decode().rstrip(BLANKS)


_SEPARATORS = {c.encode() for c in BLANKS}


def repeated_spans(texts: DataFrame) -> DataFrame:
    """id, start, windows: runs of 13-word windows of ``texts`` (id, text) that an earlier id holds."""
    spark = texts.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions")) * 4
    found = stored(texts.mapInArrow(_parse(blocks), "block int, anchor binary, wording binary, id binary, start binary, windows binary")
                   .groupBy("block").applyInArrow(_look_up, "id long, start int, windows int, repeated boolean"), "repeat-phrases")
    partial = found.filter("not repeated").groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    edges = stored(texts.join(partial, "id").mapInArrow(_edges, "h long, g long, id long, start int"), "repeat-windows")
    earliest = edges.groupBy("h", "g").agg(F.min("id").alias("earliest"), F.max("id").alias("latest")).filter("earliest < latest")
    late = edges.join(earliest, ["h", "g"]).filter("id > earliest").select("id", "start", F.lit(1).alias("windows"))
    return found.filter("repeated").select("id", "start", "windows").union(late)


def _with_cleared(docs: DataFrame, key: str, text: str, *more: Column) -> DataFrame:
    """Per row: id, ``more``, n_words, n_removed, kept_sha256 and kept_text."""
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"), *more)
    spans = repeated_spans(rows.select("id", "text")).groupBy("id").agg(
        F.collect_list(F.struct("start", "windows")).alias("spans"))
    schema = StructType(rows.drop("text").schema.fields).add("n_words", "long").add("n_removed", "long").add(
        "kept_sha256", "string").add("kept_text", "string")
    return rows.join(spans, "id", "left").mapInArrow(_cleared, schema)


def cleared(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, n_words, n_removed, kept_sha256 (of the kept words joined by a space) and kept_text."""
    return _with_cleared(docs, key, text).withColumnRenamed("id", key)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with what is left of their text; those with no words left go, other columns stay."""
    others = F.struct(*(F.col(c) for c in docs.columns if c != text)).alias("row")
    return _with_cleared(docs, key, text, others).filter("n_words > n_removed").select(
        *(F.col("kept_text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
