"""Inputs that operators once stumbled over."""

import os

import pytest

from catalink.llm import archives, lattice, minhash, sharding

TEXT = "one two three four five six seven eight nine ten eleven twelve"


def test_a_composite_number_of_slots_is_refused():
    with pytest.raises(ValueError, match="prime"):
        sharding.lookup_table(["a", "b"], 100)


def test_a_column_named_kept_id_stays(spark):
    docs = spark.createDataFrame([(1, TEXT, "x"), (2, TEXT, "y"), (3, "something else", "z")], "doc_id long, text string, kept_id string")
    assert sorted(map(tuple, minhash.without_near_duplicates(docs).collect())) == [(1, TEXT, "x"), (3, "something else", "z")]


def test_repeated_rows_score_alike_and_long_pieces_count(spark, monkeypatch):
    monkeypatch.setattr(lattice, "FREQUENT", 1)  # all words but the end are looked up by a join
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert max(map(len, lattice.vocabulary(path))) > 16
    once = [(i, f"{TEXT} {i}") for i in range(8)]
    docs = spark.createDataFrame(once + [once[3]], "doc_id long, text string")
    rows = [r for r in lattice.scored(docs, path).collect() if r.doc_id == 3]
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].n_tokens == 14 and rows[0].n_known <= 14


def test_many_packages_are_read_by_many_tasks(spark):
    packages = spark.createDataFrame([(f"file:///package-{i}",) for i in range(40)], "uri string").coalesce(1)
    assert archives.read_archives(packages).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
