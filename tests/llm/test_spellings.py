"""Spelling variants against a plain comparison of all words."""

import random
import re
import zlib
from collections import Counter

from catalink.llm import spellings


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(rows):
    count = Counter()
    for own, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            check = zlib.crc32(f"{own}:{run}".encode())
            if check % 97 == 0:
                run = run[:check % len(run)] + run[check % len(run) + 1:]
            count[run] += 1
    words = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    out = {}
    for w, n in words.items():
        near = [(-words[v], v) for v in words if _one_edit(v, w)]
        form = min(near)[1] if near and -min(near)[0] >= 2 * n else None
        out[w] = [form, None, n, len(near), words.get(form)]
    for w in words:
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w][1] = root
    return {w: tuple(v) for w, v in out.items()}


def _texts():
    """Words over few letters, so that many are near each other; made up for the test."""
    rng = random.Random(3)
    stems = ["".join(rng.choice("abÉé") for _ in range(rng.randint(4, 8))) for _ in range(60)]
    rows = [(i, " ".join(rng.choice(stems[:1 + rng.randrange(60)]) for _ in range(120))) for i in range(60)]
    rows.append((89, "kettens " * 3 + "kettensa " * 8 + "kettensab " * 20))
    return rows + [(90, None), (91, ""), (92, "123 --"), (93, "Straße×" * 4 + " STRASSE straßen" * 3), (0, rows[0][1])]


def test_variants_equal_a_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(spellings, "BLOCK", 7)
    monkeypatch.setattr(spellings, "PAIRS", 50)
    monkeypatch.setattr(spellings, "SLICE", 100)
    rows = _texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, word string")
    got = spellings.variants(df).collect()
    assert len(got) == len({r.word for r in got})
    expected = _expected(rows)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == expected
    assert any(v[0] and v[1] != v[0] for v in expected.values())  # some roots are more than one step away


def test_no_texts_no_variants(spark):
    assert spellings.variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []
