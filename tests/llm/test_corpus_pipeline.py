"""The corpus pipeline on a small folder of made-up documents."""

import random
from collections import Counter

import corpus_pipeline
from catalink.llm import mixture, quality


def made_up_documents() -> list[tuple]:
    """Sentences of common English words; the first six documents are delivered three times."""
    rng = random.Random(8)
    words = quality.COMMON_WORDS["en"] + [a + b for a in ("gard", "wat", "hous", "riv", "stone") for b in ("en", "er", "es", "ing", "ly")]
    rows = []
    for i in range(30):
        text = " ".join(rng.choice(words) for _ in range(120))
        rows += [(i, text, "en", "ab"[i % 2], len(text))] * (3 if i < 6 else 1)
    return rows


def test_repeated_rows_do_not_multiply(spark, tmp_path):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = Counter((r.doc_id, r.start) for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "start").collect())
    assert {i for i, _ in pieces} == set(range(30))
    assert max(pieces.values()) <= mixture.MOST_LAPS


def test_mixing_counts_repeated_rows_each_for_itself(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, lang string, source string, n_chars long")
    planned = sum(r.copies for r in mixture.planned(docs).collect())
    assert mixture.mixed(docs).count() == planned
