"""Groups spelling variants of words that differ by a single edit.

Words are runs of Latin letters with A-Z in lower case. Two words are near when one
inserted, deleted or replaced letter turns one into the other. That holds exactly
when their common prefix and their common suffix together reach the length of the
longer word minus one. All letters have code points below 256, so words lie in
padded matrices of bytes, aligned left for prefixes and right for suffixes, and
whole blocks of word pairs are compared at once.

A single edit leaves the first or the last half of the shorter word as it is, so
only words that share such a half are compared. A half that many words share is cut
into blocks, and every pair of blocks is a piece of work of its own; pieces are dealt
evenly over all tasks. Only near pairs leave a task.

Every word then points to its most frequent near word if that is at least ``RATIO``
times as frequent. Following these pointers leads to the root; frequencies grow by
``RATIO`` with each step, so a few rounds of doubling the step reach it.

A share of the letters can be dropped on the way in, chosen by a checksum of
document and word: this makes misspellings whose right form is known.

Results for special rows: null and empty texts have no words; rows that repeat count
again; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.tables import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
RATIO = 2
BLOCK = 1_024           # words of a block, about
PIECES = 50_000         # words that a task compares at once, about
PAIRS = 1 << 18         # word pairs held in memory at once
SLICE = 1 << 22         # characters of a text that are split into words at once
HELD = 300_000          # different words that a task counts before it passes them on


def _slices(text: str) -> Iterator[str]:
    """A text in parts that end between words."""
    at = 0
    while len(text) - at > SLICE:
        end = re.compile(f"[^{LETTERS[1:-2]}]").search(text, at + SLICE)
        if end is None:
            break
        yield text[at:end.start()]
        at = end.start()
    yield text[at:]


def _counted(drop: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, total = re.compile(LETTERS), Counter()

        def passed_on():
            out = pa.RecordBatch.from_pydict({"word": pa.array(total.keys(), pa.string()), "n": pa.array(total.values(), pa.int64())})
            total.clear()
            return out
        for batch in batches:
            for own, text in zip(batch.column(0), batch.column(1)):
                start = zlib.crc32(f"{own.as_py()}:".encode())
                words = Counter()
                for part in _slices(text.as_py()):
                    words.update(letters.findall(part.encode().lower().decode()))  # bytes lower only A-Z
                for word, n in words.items():
                    if drop and not (check := zlib.crc32(word.encode(), start)) % drop:
                        at = check % len(word)
                        word = word[:at] + word[at + 1:]
                    total[word] += n
                if len(total) > HELD:
                    yield passed_on()
        yield passed_on()
    return run


def counted(docs: DataFrame, drop: int = 97, key: str = "doc_id", text: str = "text") -> DataFrame:
    """word, n: how often each word occurs. In one of ``drop`` words of a document a letter is missing; 0 keeps all."""
    found = docs.filter(F.col(text).isNotNull()).select(F.col(key), F.col(text)).mapInArrow(_counted(drop), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _dealt(words: DataFrame) -> DataFrame:
    """Every word once for each piece of work that it takes part in.

    ``short`` is the length of the shorter word of the pairs, ``tail`` tells which half they share.
    """
    def halves(short):
        half = F.floor(short / 2).cast("int")
        return [F.struct(short.alias("short"), F.lit(False).alias("tail"), F.substring("word", F.lit(1), half).alias("half")),
                F.struct(short.alias("short"), F.lit(True).alias("tail"), F.substring("word", -half, half).alias("half"))]
    size = F.length("word")
    group = ["short", "tail", "half"]
    shared = words.select("word", "n", F.explode(F.array(*halves(size), *halves(size - 1))).alias("g")).select("word", "n", "g.*")
    large = shared.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).filter("blocks > 1")
    blocked = shared.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("blocks"))
    return (blocked.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("word", "n", "short", "tail", "block",
                    F.xxhash64(*group, F.least("block", "other"), F.greatest("block", "other")).alias("piece"),
                    (F.col("block") == F.col("other")).alias("alone")))


def _matrix(words: list[bytes], width: int, right: bool) -> np.ndarray:
    lines = b"".join(w.rjust(width, b"\0") if right else w.ljust(width, b"\0") for w in words)
    return np.frombuffer(lines, np.uint8).reshape(len(words), width)


def _equal_from_start(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of each pair of rows; rows differ somewhere."""
    return (a != b).argmax(axis=1)


def near_pairs(words: list[str], short: np.ndarray, tail: np.ndarray, block: np.ndarray, alone: np.ndarray,
               piece: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the two words of all near pairs within pieces, each pair once over all pieces."""
    size = np.array([len(w) for w in words])
    order = np.lexsort((size, piece))
    piece, size, short, tail, block, alone = (x[order] for x in (piece, size, short, tail, block, alone))
    first, last = np.searchsorted(piece, piece, "left"), np.searchsorted(piece, piece, "right")
    # Words of the shorter length meet all that follow them in their piece: equal ones in length, then longer ones.
    follow = np.where(size == short, last - np.arange(len(piece)) - 1, 0)
    del first
    width = int(size.max(initial=1))
    spelled = [words[i].encode("latin-1") for i in order]
    left, right = _matrix(spelled, width, False), _matrix(spelled, width, True)[:, ::-1]
    ends = np.cumsum(follow)
    start = 0
    while start < len(piece):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS, "right")))
        a = np.repeat(np.arange(start, stop), follow[start:stop])
        b = a + 1 + np.arange(len(a)) - np.repeat(ends[start:stop] - follow[start:stop] - (ends[start - 1] if start else 0), follow[start:stop])
        # Two blocks meet only each other; pairs within a block belong to the piece of that block alone.
        wanted = alone[a] | (block[a] != block[b])
        a, b = a[wanted], b[wanted]
        prefix = _equal_from_start(left[a], left[b])
        # Pairs that share both halves count where they share the first.
        wanted = ~tail[a] | (prefix < short[a] // 2)
        a, b, prefix = a[wanted], b[wanted], prefix[wanted]
        near = prefix + _equal_from_start(right[a], right[b]) >= size[b] - 1
        yield order[a[near]], order[b[near]]
        start = stop


def _compared(table: pa.Table) -> pa.Table:
    words, n = table.column("word").to_pylist(), table.column("n").to_numpy()
    columns = [table.column(c).to_numpy() for c in ("short", "tail", "block", "alone", "piece")]
    pairs = list(near_pairs(words, *columns))
    a, b = (np.concatenate([p[i] for p in pairs]) if pairs else np.zeros(0, np.int64) for i in (0, 1))
    own, other = np.append(a, b), np.append(b, a)
    texts = table.column("word").combine_chunks()
    return pa.table({"word": texts.take(pa.array(own)), "near": texts.take(pa.array(other)), "near_n": pa.array(n[other])})


def near_words(words: DataFrame) -> DataFrame:
    """word, near, near_n: every near pair of ``words`` (word, n), both ways round."""
    pieces = stored(_dealt(words), "spelling-pieces")
    shares = max(1, -(-pieces.count() // PIECES))
    return pieces.groupBy(F.pmod("piece", F.lit(shares)).alias("share")).applyInArrow(_compared, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: where the forms of every word lead, doubling the step each time."""
    now = forms.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(now.join(ahead, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "spelling-roots")
        now = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return now


def variants(docs: DataFrame, shortest: int = 5, least: int = 3, drop: int = 97, key: str = "doc_id", text: str = "text") -> DataFrame:
    """word, form, root, n, n_near, form_n for every word of at least ``shortest`` letters and ``least`` occurrences."""
    words = stored(counted(docs, drop, key, text).filter((F.length("word") >= shortest) & (F.col("n") >= least)), "spelling-words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best"))
    frequent = -F.col("best.less") >= RATIO * F.col("n")
    forms = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")), "spelling-forms")
    return forms.join(_roots(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")
