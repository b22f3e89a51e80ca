"""Language-model scores from a subword lattice.

An existing subword vocabulary spells every word in many ways. Its pieces have
unigram scores, and the probability of a word is the sum over all its spellings
of the product of their scores, found by a forward recursion over the word's
bytes in log space. A text's probability is the product over its words and its
end. The vocabulary is used as it is; only the scores of its pieces are fitted
to the corpus, by expectation-maximisation over all distinct training words.

A training word is also a piece of its own, which spans it whole. Its score is
its discounted share of the training words, and what the discounts free goes to
the spellings in smaller pieces. Known words thus keep their frequency, and
unknown ones get the probability of their parts.

* Every distinct word is counted and scored once, so the work in Python grows
  with the vocabulary of the corpus and not with its length.
* The ``FREQUENT`` most common words go to every task as a table of fixed size;
  the rest of the words meet their counts and scores in a join. Both know a word
  by a 64-bit fingerprint.
* For comparison each text also gets ``base_score``, a smoothed model of whole
  words.

Words have A-Z lower-cased. Results for special rows: null and empty texts
consist of the end alone; words of any length and bytes have spellings, since
the vocabulary holds all single bytes; rows that share a key are scored each for
itself; an empty table gives an empty result, and without
training texts all counts are 0 and pieces keep their first scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.llm.tables import stored
from catalink.llm.words import fingerprints

FREQUENT = 50_000
PASSES = 2              # of expectation-maximisation
DISCOUNT = 0.5          # taken off each word's count
SMOOTHING = 0.1         # count that every piece has beforehand
LATTICE_BYTES = 50_000  # of words that are spelled at once
END = ""                # stands for the end of a text among words
HELD_OUT = (5, 1)       # texts whose crc32 of the key leaves 1 when divided by 5

Pieces = dict[bytes, int]


def vocabulary(path: str) -> Pieces:
    """The pieces of a sentencepiece file as bytes, numbered; a leading blank marks a word's start.

    Pieces with a blank elsewhere are left out: they would span words.
    """
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    found: Pieces = {}
    for i in range(model.get_piece_size()):
        if model.is_control(i) or model.is_unknown(i):
            continue
        text = model.id_to_piece(i).replace("▁", " ")
        piece = bytes([int(text[3:5], 16)]) if model.is_byte(i) else text.encode()
        if b" " not in piece[1:]:
            found.setdefault(piece, len(found))
    return found


def first_scores(pieces: Pieces) -> np.ndarray:
    """Log probabilities to start from: frequent pieces come first in a vocabulary. The last is the end's."""
    weights = np.array([1 / (10 + i) for i in range(len(pieces))] + [0.01])
    return np.log(weights / weights.sum())


class Lattice:
    """All pieces in a number of words of equal length, and the sums over their spellings."""

    def __init__(self, words: list[bytes], tables: Tables, scores: np.ndarray):
        text = np.frombuffer(b"".join(b" " + w for w in words), np.uint8).reshape(len(words), -1).T.astype(np.uint64)
        self.n = len(text)
        #: By length less one, begin and word: the piece's number, -1 where there is none.
        self.pieces = np.full((min(len(tables), self.n), *text.shape), -1, np.int32)
        hashes = np.zeros_like(text)
        for k in range(len(self.pieces)):
            hashes = _extended(hashes[:self.n - k], text[k:])
            known, numbers = tables[k]
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                self.pieces[k, :self.n - k] = np.where(known[at] == hashes, numbers[at], -1)
        self.scores = np.append(scores, -np.inf)[self.pieces]
        self.forward = np.zeros((self.n + 1, len(words)))
        for b in range(1, self.n + 1):
            k = np.arange(min(len(self.pieces), b))
            self.forward[b] = _log_sum(self.forward[b - 1 - k] + self.scores[k, b - 1 - k])

    def totals(self) -> np.ndarray:
        """Log probability of each word over all its spellings."""
        return self.forward[-1]

    def uses(self, size: int) -> np.ndarray:
        """How often each piece is expected in these words, by number."""
        backward = np.zeros_like(self.forward)
        for a in range(self.n - 1, -1, -1):
            k = min(len(self.pieces), self.n - a)
            backward[a] = _log_sum(self.scores[:k, a] + backward[a + 1:a + 1 + k])
        found = np.zeros(size)
        for k in range(len(self.pieces)):
            own = self.pieces[k, :self.n - k]
            share = np.exp(self.forward[:self.n - k] + self.scores[k, :self.n - k] + backward[k + 1:] - self.totals())
            found += np.bincount(own[own >= 0], share[own >= 0], size)
        return found


Tables = list[tuple[np.ndarray, np.ndarray]]


def _extended(hashes: np.ndarray, byte: np.ndarray) -> np.ndarray:
    return (hashes + byte + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ hashes >> np.uint64(29)


def _log_sum(terms: np.ndarray) -> np.ndarray:
    most = terms.max(axis=0)
    return most + np.log(np.exp(terms - most).sum(axis=0))


def piece_tables(pieces: Pieces) -> Tables:
    """For each length: sorted fingerprints of the pieces of that length, and their numbers."""
    tables = []
    for length in range(1, max(map(len, pieces)) + 1):
        own = [(p, i) for p, i in pieces.items() if len(p) == length]
        hashes = np.zeros(len(own), np.uint64)
        for k in range(length):
            hashes = _extended(hashes, np.array([p[k] for p, _ in own], np.uint64))
        order = np.argsort(hashes)
        tables.append((hashes[order], np.array([i for _, i in own], np.int32)[order]))
    return tables


def lattices(words: list[bytes], tables: Tables, scores: np.ndarray) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Lattices of all words, equal lengths together, each with the indices of its words."""
    lengths = np.array([len(w) for w in words])
    order = np.argsort(lengths, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        step = max(1, LATTICE_BYTES // (int(lengths[own[0]]) + 1)) if len(own) else 1
        for a in range(0, len(own), step):
            part = own[a:a + step]
            yield part, Lattice([words[i] for i in part], tables, scores)


def fitted(words: DataFrame, pieces: Pieces) -> np.ndarray:
    """Piece scores fitted to ``words`` (word, c); the table of pieces is all that reaches the driver."""
    scores, tables = first_scores(pieces), piece_tables(pieces)
    context = words.sparkSession.sparkContext
    for _ in range(PASSES):
        sent = context.broadcast((tables, scores))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, now = sent.value
            uses = np.zeros(len(now))
            for batch in batches:
                spelled = [w.encode() for w in batch.column("word").to_pylist() if w != END]
                uses[-1] += batch.num_rows - len(spelled)
                for _, lattice in lattices(spelled, own, now):
                    uses += lattice.uses(len(now))
            used = np.flatnonzero(uses)
            yield pa.record_batch([pa.array(used, pa.int64()), pa.array(uses[used])], ["piece", "uses"])

        totals = words.filter("c > 0").select("word").mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
        found = np.full(len(scores), SMOOTHING)
        for row in totals.collect():  # at most one row per piece
            found[row["piece"]] += row["uses"]
        if found.sum() <= SMOOTHING * len(found) * 1.0001:
            return scores
        scores = np.log(found / found.sum())
    return scores


def _held_out(key: Column) -> Column:
    return F.crc32(key.cast("string").cast("binary")) % HELD_OUT[0] == HELD_OUT[1]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of texts with their training count c and whole count n, added up within slices of text."""
    for batch in batches:
        training = ~np.asarray(batch.column("held_out").to_numpy(zero_copy_only=False), bool)
        words, c, n = [END.encode()], [np.array([training.sum()])], [np.array([len(training)])]
        for part in fingerprints(batch.column("text"), lower=True):
            _, at, which, times = np.unique(part.hashes, return_index=True, return_inverse=True, return_counts=True)
            words += [w.lower() for w in part.spelled(at)]
            c.append(np.bincount(which, training[part.first + part.text], len(at)))
            n.append(times)
        yield pa.record_batch([pa.array(words, pa.binary()).cast(pa.string()), pa.array(np.concatenate(c).astype(np.int64)),
                               pa.array(np.concatenate(n).astype(np.int64))], ["word", "c", "n"])


def scored(docs: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text: key, held_out, n_tokens, n_known, train_tokens, base_score and score (log10)."""
    texts = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(_held_out(F.col(key)), F.lit(False)).alias("held_out"),
                        F.col(text).cast("string").alias("text"))
    counted = stored(texts.select("held_out", "text").mapInArrow(_counts, "word string, c long, n long")
                     .groupBy("word").agg(F.sum("c").alias("c"), F.sum("n").alias("n")), "lattice-words")
    total, distinct = counted.filter("c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    pieces = vocabulary(vocabulary_file)
    sent = docs.sparkSession.sparkContext.broadcast((piece_tables(pieces), fitted(counted, pieces)))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, scores = sent.value
        for batch in batches:
            words = [w.encode() for w in batch.column("word").to_pylist()]
            own, prints = np.full(len(words), scores[-1]), np.zeros(len(words), np.uint64)
            inner = np.array([i for i, w in enumerate(words) if w != END.encode()], np.int64)
            for at, lattice in lattices([words[i] for i in inner], tables, scores):
                own[inner[at]] = lattice.totals()
            for part in fingerprints(batch.column("word")):
                prints[part.first + part.text] = part.hashes
            yield batch.append_column("print", pa.array(prints.view(np.int64))).append_column("score", pa.array(own / math.log(10)))

    base = F.log10((F.col("c") + 0.5) / (total + 0.5 * (distinct + 1)))
    spelled = counted.mapInArrow(rate, "word string, c long, n long, print long, score double").withColumn("base", base)
    if total:
        freed = DISCOUNT * distinct / total
        whole = F.greatest(F.col("c") - DISCOUNT, F.lit(0.0)) / total
        spelled = spelled.withColumn("score", F.when(F.col("c") == 0, F.col("score") + math.log10(freed)).otherwise(
            F.log10(whole + freed * F.pow(F.lit(10.0), "score"))))
    rated = stored(spelled.select("print", "n", (F.col("c") > 0).cast("long").alias("k"), "base", "score"), "lattice-scores")
    top = sorted(rated.orderBy(F.col("print") != 0, F.desc("n"), "print").limit(FREQUENT).collect(), key=lambda r: r["print"])
    frequent = (np.array([r["print"] for r in top], np.int64), np.array([(r["k"], r["base"], r["score"]) for r in top]).reshape(-1, 3).T)
    return _summed(texts, rated, docs.sparkSession.sparkContext.broadcast(frequent)).select(
        F.col("id").alias(key), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), "score")


def _summed(texts: DataFrame, rated: DataFrame, frequent) -> DataFrame:
    """Sum the words of each text: frequent ones where the text is read, the others after a join."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = frequent.value
        for batch in batches:
            end = values[:, np.searchsorted(known, 0)]  # the end has fingerprint 0 and is always in the table
            for part in fingerprints(batch.column("text"), lower=True):
                texts_, prints = len(part.bounds) - 1, part.hashes.view(np.int64)
                at = np.minimum(np.searchsorted(known, prints), len(known) - 1)
                common = known[at] == prints
                sums = [np.bincount(part.text[common], v[at[common]], texts_) + e for v, e in zip(values, end)]
                rare = np.concatenate([[0], np.cumsum(np.bincount(part.text[~common], minlength=texts_))]).astype(np.int32)
                own = batch.slice(part.first, texts_)
                yield pa.record_batch([own.column("id"), own.column("held_out"), pa.array(np.diff(part.bounds) + 1, pa.int64()),
                                       pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                                       pa.ListArray.from_arrays(rare, prints[~common])],
                                      ["id", "held_out", "n_tokens", "n_known", "base", "score", "rare"])

    halves = stored(texts.mapInArrow(split, "id long, held_out boolean, n_tokens long, n_known long, base double, score double, "
                                            "rare array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "lattice-texts")
    rest = (halves.select("row", F.explode("rare").alias("print"))
            .join(rated.select("print", "k", F.col("base").alias("b"), F.col("score").alias("s")), "print")
            .groupBy("row").agg(F.sum("k").alias("k"), F.sum("b").alias("b"), F.sum("s").alias("s")))
    zero = F.lit(0)
    return halves.drop("rare").join(rest, "row", "left").select(
        "id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("k", zero)).alias("n_known"),
        (F.col("base") + F.coalesce("b", zero)).alias("base"), (F.col("score") + F.coalesce("s", zero)).alias("score"))
