"""Packing, mixing, sharding, archives, search and scoring on small made-up rows."""

import hashlib
import io
import itertools
import math
import os
import random
import zipfile
import zlib

import numpy as np
import pytest

from catalink.llm import archives, lattice, mixture, mtree, packing, sharding, weak_labels

TEXTS = [None, "", "  \n", "Hello, World's end", "a" * 5000, "Äpfel 你好 \U0001f600x", "the cat sat " * 1500, "tie", "tie"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_are_powers_of_two_and_restore_the_tokens(spark):
    from tokenizers import Tokenizer
    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumnRenamed("doc_id", "id")
    rows = packing.packed(docs, path, key="id").collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.id == i), key=lambda r: r.start)
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END]
        assert [t for r in own for t in r.ids] == expected
        for r in own:
            assert r.length == len(r.ids) <= packing.LONGEST and r.length & (r.length - 1) == 0
            assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
            assert (r.offset, r.doc_tokens) == (0, len(expected))


def test_sequences_of_one_length_lie_together(spark):
    texts = [(i, "word " * (i % 97)) for i in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    rows = packing.packed(docs, vocabulary("word_bpe_49k.json")).select("doc_id", "start", "length", "doc_tokens").collect()
    runs = [(length, len(list(part))) for length, part in itertools.groupby(r.length for r in rows)]
    assert len(runs) <= len(rows) // packing.BATCH_ROWS + len({r.length for r in rows})
    assert sum(r.length for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())


def test_mixture_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(0, 60), rng.choice(["a", "a", "a", "a", "b", "c", "d", None])) for i in range(3000)]
    rows += [(5000, None, "a"), (5001, "w " * 40, "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    found = {r.doc_id: r for r in mixture.planned(docs).collect()}
    sizes = {}
    for i, text, source in rows:
        assert found[i].size == len((text or "").split())
        sizes[source] = sizes.get(source, 0) + found[i].size
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mixture.WEIGHTS[k % 3] for k, s in enumerate(names)}
    target, budget, free = {}, 1.5 * sum(sizes.values()), set(names)
    while over := [s for s in free if budget * weight[s] / sum(weight[x] for x in free) > 2 * sizes[s]]:
        for s in over:
            target[s] = 2 * sizes[s]
        free -= set(over)
        budget -= sum(target[s] for s in over)
    target |= {s: budget * weight[s] / sum(weight[x] for x in free) for s in free}
    for s in names:
        own = [found[i] for i, _, source in rows if source == s]
        assert all(math.isclose(r.target, target[s]) and r.source_size == sizes[s] for r in own)
        assert abs(sum(r.taken for r in own) - target[s]) <= max(r.size for r in own) / 2
        assert all(r.taken == r.copies * r.size <= 2 * r.size and len(r.positions) == r.copies for r in own)
        assert all(0 <= p <= 1 for r in own for p in r.positions)
    mixed = mixture.mixed(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found.values())


def test_mixture_is_laid_out_in_training_order(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randrange(0, 40), rng.choice("aabc")) for i in range(600)]
    rows += rows[:20] + [(None, "w w w", None)] * 2     # repeated rows take up words of their own
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    run = []
    for r in mixture.planned(docs).collect():
        assert len(r.starts) == len(r.positions) == r.copies and r.taken == r.copies * r.size
        run += zip(r.starts, r.positions, [r.size] * r.copies)
    run.sort()
    assert [start for start, _, _ in run] == [sum(n for _, _, n in run[:k]) for k in range(len(run))]
    assert [at for _, at, _ in run] == sorted(at for _, at, _ in run)


@pytest.mark.parametrize("slope", [-0.5, 0.0, 0.5])
def test_positions_invert_the_schedule(spark, slope):
    from pyspark.sql import functions as F
    for share in (0.0, 0.3, 1.0):
        t = spark.range(1).select(mixture._time(F.lit(share), F.lit(slope))).first()[0]
        assert math.isclose((1 - slope) * t + slope * t * t, share, abs_tol=1e-12)


def test_shards_own_equal_parts_and_keep_them(spark):
    names = [f"s{i}" for i in range(10)]
    table, fewer = (sharding.lookup_table(x, 10_007) for x in (names, names[:-1]))
    counts = [table.count(i) for i in range(10)]
    assert max(counts) - min(counts) <= 1
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 0.05 * len(table)
    rows = spark.createDataFrame([(None, "x"), ("a", "y"), ("a", "z"), ("", "q")], "key string, shard string")
    found = sharding.placed(rows, "key", names, 10_007).collect()
    assert len(found) == 4 and found[1].shard == found[2].shard
    assert all(r.shard == names[table[r.slot]] for r in found)


def test_archives_round_trip(spark):
    long = "<p>" + "long page " * 3000
    pages = [(1, "http://a/1", long), (2, None, long), (3, "http://a/3", "short"), (4, "http://a/4", "short"), (5, "u\r\nX: y", None),
             (6, "http://a/6", "ä\r\n\r\n" * 60), (7, "http://a/7", long)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    packages = archives.write_archives(df, archives.archive_folder(spark))
    found = {r.page_id: r for r in archives.read_archives(packages).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        i: ("revisit", 1) if i in (2, 7) else ("response", None) for i in range(1, 8)}
    for i, _, html in pages:
        raw = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert found[i].payload is None or bytes(found[i].payload) == raw


class _Bytes(io.BytesIO):
    def read_at(self, n, at):
        return self.getvalue()[at:at + n]


def test_zip64_directory_is_read():
    raw = _Bytes()
    with zipfile.ZipFile(raw, "w", zipfile.ZIP_STORED) as z:
        for i in range(66_000):  # more members than the short directory can count
            z.writestr(zipfile.ZipInfo(f"m{i}"), str(i))
        z.writestr(zipfile.ZipInfo("last"), b"payload")
    found = archives.members(raw, len(raw.getvalue()))
    assert len(found) == 66_001
    assert raw.read_at(found[-1].size, found[-1].offset) == b"payload"


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=12).tolist()) for i in range(700)]
    vectors += [(700 + i, vectors[5][1]) for i in range(60)]  # many equal vectors
    vectors += [(900, None), (901, [float("nan")] * 12), (902, [None] * 12), (903, [float("inf")] * 12)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(4)
    found = {}
    for r in mtree.nearest(df, df.filter("vec_id % 20 = 0"), 20).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors if i < 900}
    assert found.keys() == {i for i in whole if i % 20 == 0}
    for q, rows in found.items():
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        assert sorted(rows) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_lattice_sums_over_all_spellings():
    pieces = {b" ": 0, b"a": 1, b"b": 2, b" a": 3, b"ab": 4}
    scores = np.log([0.3, 0.2, 0.2, 0.2, 0.1, 1e-9])
    # " ab" is " "+"a"+"b", " a"+"b" or " "+"ab".
    expected = 0.3 * 0.2 * 0.2 + 0.2 * 0.2 + 0.3 * 0.1
    tables = lattice.piece_tables(pieces)
    found = {int(i): x for at, own in lattice.lattices([b"ab", b"a", b"ab"], tables, scores) for i, x in zip(at, own.totals())}
    assert found == pytest.approx({0: math.log(expected), 1: math.log(0.3 * 0.2 + 0.2), 2: math.log(expected)})
    uses = lattice.Lattice([b"ab"], tables, scores).uses(len(scores))
    assert uses[:5] == pytest.approx(np.array([0.012 + 0.03, 0.012, 0.012 + 0.04, 0.04, 0.03]) / expected)


def test_scores_of_texts(spark):
    rows = [(i, "the cat sat on the mat " * (i % 4)) for i in range(40)] + [(100, None), (101, "Zyx你 the"), (102, "q" * 3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in lattice.scored(df, vocabulary("piece_bpe_32k.model")).collect()}
    held = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 5 == 1}
    tokens = {i: [*(t or "").lower().split(), ""] for i, t in rows}
    count = {}
    for i in tokens.keys() - held:
        for w in tokens[i]:
            count[w] = count.get(w, 0) + 1
    total = sum(count.values())
    for i, words in tokens.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (i in held, len(words), total)
        assert r.n_known == sum(w in count for w in words)
        base = sum(math.log10((count.get(w, 0) + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert -math.inf < r.score < 0


def test_estimation_finds_the_bad_labeller():
    rng = random.Random(5)
    patterns = {}
    for _ in range(4000):
        good = rng.random() < 0.7
        votes = tuple(int(good) if rng.random() < p else int(not good) for p in (0.95, 0.9, 0.6))
        patterns[votes] = patterns.get(votes, 0) + 1
    prior, chance = weak_labels.accuracies([(list(v), n) for v, n in patterns.items()])
    assert abs(prior - 0.7) < 0.05
    assert abs(chance[0][1][1] - 0.95) < 0.04 and abs(chance[2][1][1] - 0.6) < 0.04


def test_weak_labels_on_odd_rows(spark):
    good = "The cat sat on the mat and the dog ran to the park. " * 12
    rows = [(i, f"{good} number{i}") for i in range(30)] + [(50 + i, f"$$## {i} &&%% !! " * 30) for i in range(15)] + [(90, None), (91, "")]
    found = {r.doc_id: r for r in weak_labels.scored(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i].kept for i in range(30)) and not any(found[50 + i].kept for i in range(15))
    assert all(found[i].score is None and not found[i].kept for i in (90, 91))
    assert weak_labels.scored(spark.createDataFrame([], "doc_id long, text string")).count() == 0
