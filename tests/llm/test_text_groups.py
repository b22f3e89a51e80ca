"""Operators that compare documents, against plain Python on small made-up texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from catalink.llm import minhash, quality, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, signature string, measures int"


def made_up_texts() -> list[tuple[int, str | None]]:
    """Random prose with copies, edited copies, shared passages and odd texts."""
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "en", "ol", "ir", "ut")]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(60)
    texts: list[str | None] = [None, "", " \t\n ", "one", "One two", "a b c d", "x" * 70_000, prose(12), prose(13)]
    base = prose(300)
    texts += [base, base.upper(), base.replace(" ", "\n", 3), base]
    for _ in range(25):  # edited copies at all degrees of similarity
        edited = base.split()
        for _ in range(rng.randrange(1, 25)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        texts.append(" ".join(edited))
    texts += [f"{prose(rng.randrange(5, 90))} {passage} {prose(rng.randrange(5, 90))}" for _ in range(12)]
    texts += [(passage + "\n") * 4, "Äö 你好　世界   x\x85y " * 9, prose(30_000)]
    order = list(range(100, 100 + len(texts)))
    rng.shuffle(order)
    return list(zip(order, texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, "s", "clash", 1) for i, t in made_up_texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_near_duplicate_groups_equal_brute_force(docs):
    sets = {}
    for i, text in made_up_texts():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, s in sets.items():
            for b, r in sets.items():
                if s and r and group[b] < group[a] and 100 * len(s & r) >= 75 * len(s | r):
                    group[a], changed = group[b], True
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    kept = minhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if group[i] == i}


def test_repeats_equal_brute_force(docs):
    first, split = {}, {i: (t or "").encode().split() for i, t in made_up_texts()}
    for i in sorted(split):
        for k in range(len(split[i]) - 12):
            first.setdefault(tuple(split[i][k:k + 13]), i)
    found = {r.doc_id: r for r in repeats.cleared(docs).collect()}
    assert found.keys() == split.keys()
    for i, words in split.items():
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < i for j in range(13)}
        kept = [w for k, w in enumerate(words) if k not in gone]
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
        assert found[i].kept_sha256 == hashlib.sha256(b" ".join(kept)).hexdigest()
        assert (found[i].kept_text or "").encode().split() == kept


def test_quality_counts_equal_plain_python(docs):
    found = {r.doc_id: r for r in quality.judged(docs).collect()}
    for i, text in made_up_texts():
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times, lines = Counter(windows), [x for x in text.split("\n") if WORD.search(x)]
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i][c] for c in quality.COUNTS) == counts
        assert found[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (found[i].base_failed and found[i].kept)


def test_distances_tell_junk_from_prose(spark):
    # Made-up sentences of common English words, and one text of symbols.
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(quality.COMMON_WORDS["en"] + [a + b for a in ("gard", "wat", "hous", "riv", "stone") for b in ("en", "er", "es", "ing", "ly")]) for _ in range(120)), "en")
            for i in range(30)]
    rows.append((99, " ".join(f"{k}$%#{k}" for k in range(200)), "en"))
    found = {r.doc_id: r for r in quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i].kept for i in range(30))
    assert not found[99].kept and not found[99].base_failed


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (minhash.near_duplicates(empty), repeats.cleared(empty), quality.judged(empty)):
        assert result.count() == 0


def test_groups_meet_through_chains(spark):
    """Each text resembles the next, the ends do not resemble each other."""
    words = [f"w{k}" for k in range(400)]
    rows = [(i, " ".join(words[10 * i:10 * i + 200]), "en", "s", "", 0) for i in range(15)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component_id for r in found} == {0}
    sizes = defaultdict(int)
    for r in found:
        sizes[r.n_shingles] += 1
    assert sizes == {196: 15}


def test_pairs_near_the_threshold_share_a_region():
    """Made-up shingle sets at similarity 0.75: of 8,000 pairs, hardly any may miss all orders."""
    rng, missed = np.random.default_rng(3), 0
    for _ in range(8):
        signatures = []
        for _ in range(1000):
            s = rng.integers(0, 1 << 64, 140, np.uint64)  # 105 shared, and 35 that one of the two has besides
            signatures += [minhash._signature(s[:105]).tobytes(), minhash._signature(s).tobytes()]
        batch = pa.record_batch([pa.array(range(2000), pa.int64()), pa.array(signatures, pa.binary())], ["id", "signature"])
        keys = next(minhash._forest([batch])).column("key").to_numpy().reshape(1000, 2, minhash.ORDERS) >> minhash.REGION_BITS
        missed += int((keys[:, 0] != keys[:, 1]).all(axis=1).sum())
    assert missed <= 2


def test_texts_from_one_form_are_not_all_paired(spark, monkeypatch):
    """Made-up letters of one form, each with words of its own, stay just under the threshold."""
    form = " ".join(f"w{k}" for k in range(170))
    rows = [(i, form + "".join(f" own{i}x{k}" for k in range(29)), "en", "s", "", 0) for i in range(120)]
    confirm, pairs = minhash._confirmed, []
    monkeypatch.setattr(minhash, "_confirmed", lambda some, texts: pairs.append(confirm(some, texts)) or pairs[-1])
    found = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.kept for r in found) and len(found) == len(rows)
    assert pairs[-1].count() == 0


def test_blocks_of_a_large_region_hold_every_pair_with_a_near_text(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", 10)
    near = {i for i in range(100) if i % 3 == 0}
    rows = spark.createDataFrame([(i, 7, i) for i in range(100)], "id long, region long, label long")
    marked = spark.createDataFrame([(i, 100, bytearray(b"\1" * minhash.RANGES), 100 if i in near else 86, i in near, [7]) for i in range(100)],
                                   "id long, n_shingles long, sketch binary, shared long, near boolean, regions array<long>")
    blocks = minhash._blocks(rows, marked)
    sizes = [r["count"] for r in blocks.groupBy("block").count().collect()]
    assert len(sizes) > 10 and max(sizes) < 50
    found = blocks.groupBy("block").applyInPandas(minhash._across, "a long, b long").collect()
    assert sorted((r.a, r.b) for r in found) == [(a, b) for a in range(100) for b in range(a + 1, 100) if a in near or b in near]
