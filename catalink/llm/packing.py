"""Packs tokenised documents into sequences by power-of-two decomposition.

A document of n tokens is cut, front to back, into as many full sequences as fit
and then into the powers of two that add up to the rest, largest first. Each
piece is a sequence of its own: no sequence crosses documents, and none needs
padding. ``length`` is the bucket that a sequence belongs to. Sequences of one
length are collected and leave a task together, as a run of rows that makes up a
training batch. Full buckets are emptied at once, so a task holds a few of them only.

Results for special rows: null and empty texts consist of the end token alone
and give one piece of length 1; repeated rows are packed each for itself; an
empty table gives an empty result. Extra columns do not take part.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST = 2048      # tokens of the largest sequences; a power of two
END = 1             # token id that closes a document
BATCH_ROWS = 1024   # sequences of one length that leave a task together
MOST_WORDS = 1_200_000    # words whose ids a worker remembers


@cache
def _tokenizer(path: str):
    from tokenizers import Tokenizer
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path), {}


def word_ids(path: str, texts: list[str | None]) -> Iterator[np.ndarray]:
    """Token ids of each text, closed by the end token.

    The vocabulary never joins characters across white space, so every word is
    encoded once and remembered.
    """
    tokenizer, known = _tokenizer(path)
    if len(known) > MOST_WORDS:
        known.clear()
    split = [(t or "").encode().split() for t in texts]
    new = list({w for words in split for w in words if w not in known})
    for word, encoded in zip(new, tokenizer.encode_batch([w.decode() for w in new], add_special_tokens=False)):
        known[word] = np.array(encoded.ids, "<u4").tobytes()
    end = np.array([END], "<u4").tobytes()
    for words in split:
        yield np.frombuffer(b"".join([known[w] for w in words]) + end, "<u4")


def pieces(n: int, longest: int = LONGEST) -> list[int]:
    """Lengths of the pieces of a document of ``n`` tokens."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(longest.bit_length() - 1, -1, -1) if rest >> b & 1]


def _pack(path: str, longest: int):
    def rows(length: int, bucket: list[tuple]) -> pa.RecordBatch:
        keys, starts, tokens, ids = zip(*bucket)
        offsets = np.arange(len(bucket) + 1, dtype=np.int32) * np.int32(length)
        columns = [keys, starts, [length] * len(bucket), [zlib.crc32(i) for i in ids], tokens]
        return pa.record_batch([*(pa.array(c, pa.int64()) for c in columns),
                                pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), "<i4"))],
                               ["id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets: dict[int, list[tuple]] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for key, ids in zip(part.column("id").to_pylist(), word_ids(path, part.column("text").to_pylist())):
                    start, own = 0, memoryview(ids).cast("B")
                    for length in pieces(len(ids), longest):
                        bucket = buckets.setdefault(length, [])
                        bucket.append((key, start, len(ids), bytes(own[4 * start:4 * (start + length)])))
                        start += length
                        if len(bucket) == BATCH_ROWS:
                            yield rows(length, buckets.pop(length))
        for length in sorted(buckets):
            yield rows(length, buckets[length])
    return run


def packed(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", longest: int = LONGEST) -> DataFrame:
    """One row per sequence: key, start, length, ids_crc32, doc_tokens, ids, sequence_id and offset.

    ``tokenizer`` is the path of a tokenizers file that every executor can read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        _pack(tokenizer, longest),
        "id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>")
    return rows.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn(
        "offset", F.lit(0).cast("long")).withColumnRenamed("id", key)
